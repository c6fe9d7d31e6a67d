"""Language identification as mixture inference.

Every language is a distribution over hashed character trigrams, counted over
all labelled rows. A text is taken as a mixture of languages: expectation
maximisation estimates the proportions, and a language joins the mixture only
if it raises the log-likelihood by more than a penalty that grows with the log
of the text's length. The predicted language is the one with the largest share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versus.llm.tables import slices

UNKNOWN = "und"
BUCKETS = 1 << 16
EM_ROUNDS = 30


@dataclass
class LanguageModel:
    """``likelihood[bucket, language]``: probability of a trigram bucket in each language."""

    languages: list[str]
    likelihood: np.ndarray


def _trigrams(text: str) -> np.ndarray:
    """Hash buckets of the overlapping character trigrams of a lower-cased, space-padded text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count trigrams per language over all rows with a ``text`` and a ``lang``.

    Tasks send one row per language and bucket, so what reaches the driver is
    bounded by languages times ``BUCKETS``. Rows with a null text or label teach nothing.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                found += np.bincount(_trigrams(text), minlength=BUCKETS)
        for lang, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used.astype(np.int32), "n": found[used]})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    seen = np.zeros((BUCKETS, len(languages)))
    index = {lang: i for i, lang in enumerate(languages)}
    seen[table.column("bucket").to_numpy(), [index[x] for x in table.column("lang").to_pylist()]] = table.column("n").to_numpy()
    smoothed = seen + 0.5
    return LanguageModel(languages, smoothed / smoothed.sum(axis=0))


def mixture(likelihood: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Proportions of the languages whose set has the best penalised likelihood.

    ``likelihood`` has a row per distinct trigram and a column per language,
    ``counts`` says how often each occurs. Starts with the best single language
    and adds the one that helps most. The log-likelihood is concave in the
    proportions, so the largest slope bounds any gain still possible: most texts
    stop there without a run of expectation maximisation.
    """
    total = counts.sum()
    single = counts @ np.log(likelihood)
    chosen = [int(single.argmax())]
    share = np.zeros(likelihood.shape[1])
    share[chosen] = 1.0
    best = single.max()
    while len(chosen) < likelihood.shape[1]:
        slope = (counts / (likelihood @ share)) @ likelihood - total
        slope[chosen] = -np.inf
        if slope.max() <= penalty * np.log(total):
            break
        trial = [*chosen, int(slope.argmax())]
        part, mix = likelihood[:, trial], np.full(len(trial), 1 / len(trial))
        for _ in range(EM_ROUNDS):
            mix = mix * ((counts / (part @ mix)) @ part) / total
        value = counts @ np.log(part @ mix)
        if value - best <= penalty * np.log(total):
            break
        chosen, best = trial, value
        share = np.zeros(likelihood.shape[1])
        share[chosen] = mix
    return share


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 4.0) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` (the share of that language,
    0 to 1), ``languages`` and ``shares`` (the whole mixture, largest share first).

    Only ``text`` decides. A text that is null or has no letter is ``und`` with
    score 0 and an empty mixture, and so is every text if no language was learned.
    Repeated rows each get their row; other columns of ``docs`` are not read.
    """
    languages, likelihood = model.languages, model.likelihood

    def predict(batches):
        for batch in slices(batches):
            out = {"doc_id": batch.column("doc_id"), "lang_pred": [], "score": [], "languages": [], "shares": []}
            for text in batch.column("text").to_pylist():
                share = np.zeros(0)
                if languages and text and any(map(str.isalpha, text)):
                    buckets, counts = np.unique(_trigrams(text), return_counts=True)
                    share = mixture(likelihood[buckets], counts, penalty)
                order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0]
                out["lang_pred"].append(languages[order[0]] if order else UNKNOWN)
                out["score"].append(float(min(1.0, share[order[0]])) if order else 0.0)
                out["languages"].append([languages[i] for i in order])
                out["shares"].append([float(share[i]) for i in order])
            yield pa.RecordBatch.from_arrays([
                out["doc_id"], pa.array(out["lang_pred"], pa.string()), pa.array(out["score"], pa.float64()),
                pa.array(out["languages"], pa.list_(pa.string())), pa.array(out["shares"], pa.list_(pa.float64())),
            ], names=list(out))

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, languages array<string>, shares array<double>"
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
