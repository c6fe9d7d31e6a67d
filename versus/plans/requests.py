"""Jobs over the pair-request log: resolution, validation, demand and rule-based scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versus.operators import evaluation, fuzzy, pairs
from versus.operators.models import strengths
from versus.operators.scoring import DIFFERENTIAL_WEIGHTS_3, differential, vote_label
from versus.plans.common import NAMED, entities, labelled_request_pairs
from versus.session import scratch_path
from versus.sources.sinks import write_parquet
from versus.sources.tables import read_requests

STAT_NAMES = ("hp", "attack", "defence", "sp_attack", "sp_defence", "speed")


def resolve_requests(spark: SparkSession, base: str, ents: DataFrame | None = None) -> DataFrame:
    """Each distinct request with both names normalised and resolved to entity ids."""
    ents = ents if ents is not None else entities(spark, base, NAMED)
    return pairs.resolve_requests(read_requests(spark, base), ents)


def _unknown_keys(resolved: DataFrame) -> DataFrame:
    """(key, request_id) for every non-null key that resolves to no entity."""
    a = resolved.where(F.col("a_key").isNotNull() & ~F.col("a_found")).select(F.col("a_key").alias("key"), "request_id")
    b = resolved.where(F.col("b_key").isNotNull() & ~F.col("b_found")).select(F.col("b_key").alias("key"), "request_id")
    return a.unionByName(b).distinct()


def suggest_names(spark: SparkSession, base: str) -> DataFrame:
    """For each unknown requested name: the most similar entity name if close enough."""
    ents = entities(spark, base, NAMED)
    resolved = resolve_requests(spark, base, ents)
    unknown = _unknown_keys(resolved).checkpoint(eager=True)
    counts = unknown.groupBy("key").agg(F.count(F.lit(1)).alias("requests"))
    suggested = fuzzy.suggest(unknown.select("key"), ents.select("name"))
    return suggested.join(counts, "key").select("key", "suggestion", "similarity", "requests")


def quarantine_requests(resolved: DataFrame) -> DataFrame:
    """Distinct requests that cannot be scored, with the reason."""
    reason = (
        F.when(F.col("a_key").isNull(), "null a_name")
        .when(~F.col("a_found"), "unknown a_name")
        .when(F.col("b_key").isNull(), "null b_name")
        .when(~F.col("b_found"), "unknown b_name")
    )
    return resolved.withColumn("reason", reason).where(F.col("reason").isNotNull())


def request_quality_report(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Per channel: rows, distinct requests, redeliveries, missing/unknown names, self pairs, late arrivals.

    The unresolvable requests are written with their reason to ``quarantine``, or to a new
    folder below the scratch root.
    """
    raw = read_requests(spark, base)
    resolved = pairs.resolve_requests(raw, entities(spark, base, NAMED), keep=("b_name", "ingested_at"))
    write_parquet(quarantine_requests(resolved), quarantine or scratch_path(spark, "quarantine"))
    late = F.col("ingested_at") > F.col("submitted_at") + F.expr("INTERVAL 1 HOUR")
    per_channel = resolved.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("b_name").isNull()).alias("null_b"),
        F.count_if(~F.col("a_found")).alias("unknown_a"),
        F.count_if(F.col("b_key").isNotNull() & ~F.col("b_found")).alias("unknown_b"),
        F.count_if(F.col("a_key") == F.col("b_key")).alias("self_pairs"),
        F.count_if(late).alias("late"),
    )
    rows = raw.groupBy("channel").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(per_channel, "channel").select(
        "channel", "rows", "requests", (F.col("rows") - F.col("requests")).alias("redelivered"),
        "null_b", "unknown_a", "unknown_b", "self_pairs", "late",
    )


def hot_entities(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k entities most often requested as first side, with counts and shares."""
    ents = entities(spark, base, NAMED)
    resolved = pairs.resolve_requests(read_requests(spark, base), ents)
    counts = resolved.where(F.col("a_found")).groupBy("a_id").agg(F.count(F.lit(1)).alias("requests"))
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("requests")).first()[0] or 0
    order = [F.col("requests").desc(), F.col("a_id").asc()]
    top = counts.orderBy(*order).limit(k)
    names = ents.select(F.col("entity_id").alias("a_id"), "name")
    # At most k rows remain, so numbering them in one window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.join(names, "a_id").select(
        "rank", "a_id", "name", "requests", (F.col("requests") / F.lit(float(total))).alias("share")
    )


def pair_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Affinity product of a's categories against b's for every resolved request pair."""
    return labelled_request_pairs(spark, base).select("request_id", "a_id", "b_id", "product")


def net_advantage(spark: SparkSession, base: str) -> DataFrame:
    """Clipped log2 category advantage of a over b for every resolved request pair."""
    return labelled_request_pairs(spark, base).select("request_id", "product", "advantage")


def pair_features(spark: SparkSession, base: str) -> DataFrame:
    """Names, advantage, six-term differential, speed gap and both sides' stats per pair."""
    lp = labelled_request_pairs(spark, base)
    return lp.select(
        "request_id", "a_name", "b_name", "advantage", "differential", "speed_gap",
        *[f"a_{s}" for s in STAT_NAMES], *[f"b_{s}" for s in STAT_NAMES],
    )


def diff_features(spark: SparkSession, base: str) -> DataFrame:
    """The raw affinity product and the six stat differences per resolved pair."""
    lp = labelled_request_pairs(spark, base)
    return lp.select(
        "request_id", "product", *[(F.col(f"a_{s}") - F.col(f"b_{s}")).cast("int").alias(f"d_{s}") for s in STAT_NAMES]
    )


def rule_labels(spark: SparkSession, base: str) -> DataFrame:
    """Weighted-vote label of every resolved request pair."""
    return labelled_request_pairs(spark, base).select("request_id", "advantage", "differential", "speed_gap", "label")


def request_win_rates(spark: SparkSession, base: str, ents: DataFrame | None = None) -> DataFrame:
    """Per first-side entity: requested pairs, those it wins by the rule label, and the share."""
    lp = labelled_request_pairs(spark, base, ents=ents)
    agg = lp.groupBy("a_id").agg(F.count(F.lit(1)).alias("pairs"), F.sum("label").cast("long").alias("wins"))
    return agg.select("a_id", "pairs", "wins", (F.col("wins") / F.col("pairs")).alias("win_rate"))


def category_matchup_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Share of requested pairs the first side wins, by both sides' primary categories."""
    lp = labelled_request_pairs(spark, base)
    agg = lp.groupBy("a_cat1", "b_cat1").agg(F.count(F.lit(1)).alias("pairs"), F.sum("label").cast("long").alias("wins"))
    return agg.select("a_cat1", "b_cat1", "pairs", "wins", (F.col("wins") / F.col("pairs")).alias("win_share"))


def advantage_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Requested pairs and first-side wins per category advantage value."""
    lp = labelled_request_pairs(spark, base)
    agg = lp.groupBy("advantage").agg(F.count(F.lit(1)).alias("pairs"), F.sum("label").cast("long").alias("wins"))
    return agg.select("advantage", "pairs", "wins", (F.col("wins") / F.col("pairs")).alias("win_share"))


def judged_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Rule-labelled request pairs with the prediction-time rule (three-term differential)."""
    lp = labelled_request_pairs(spark, base, keep=("channel",))
    prediction = vote_label(F.col("advantage"), differential(DIFFERENTIAL_WEIGHTS_3), F.col("speed_gap"))
    return lp.withColumn("prediction", prediction)


def split_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of pairs whose prediction-time label equals the training label, per channel."""
    return evaluation.accuracy_by(judged_pairs(spark, base), "channel")


def class_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support of the prediction-time rule against the label."""
    return evaluation.class_report(judged_pairs(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Counts of judged pairs by actual and predicted label, zero cells included."""
    return evaluation.confusion_matrix(judged_pairs(spark, base))


def request_label_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and UTC day of submission: resolved request pairs, first-side wins and their share."""
    lp = labelled_request_pairs(spark, base, keep=("channel", "submitted_at"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86400).cast("int")).alias("day")
    agg = lp.groupBy("channel", day).agg(F.count(F.lit(1)).alias("pairs"), F.sum("label").cast("long").alias("wins"))
    return agg.select("channel", "day", "pairs", "wins", (F.col("wins") / F.col("pairs")).alias("win_share"))


def unresolved_name_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Requested names that match no entity, grouped by the entity they most resemble, with counts.

    A request that carries two names of a group counts once. Names without a suggestion form one group.
    """
    ents = entities(spark, base, NAMED)
    carried = _unknown_keys(resolve_requests(spark, base, ents)).checkpoint(eager=True)
    per_name = carried.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    found = fuzzy.suggest(per_name.select("key"), ents.select("name")).select("key", "suggestion").checkpoint(eager=True)
    names = found.join(per_name, "key").groupBy("suggestion").agg(
        F.count(F.lit(1)).alias("spellings"), F.min(F.struct((-F.col("n")).alias("n"), "key")).alias("top")
    )
    requests = carried.join(found, "key").select("suggestion", "request_id").distinct().groupBy("suggestion").agg(F.count(F.lit(1)).alias("requests"))
    requests = requests.withColumnRenamed("suggestion", "_s")
    joined = names.join(requests, F.col("suggestion").eqNullSafe(F.col("_s"))).join(ents.select("entity_id", "name").hint("merge"), F.col("suggestion") == F.col("name"), "left")
    return joined.select("suggestion", "entity_id", "spellings", "requests", F.col("top.key").alias("top_spelling"), (-F.col("top.n")).alias("top_requests"))


def strength_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per requested entity: its matches, its wins by the rule label, and a strength that weighs how strong its opponents were."""
    ents = entities(spark, base)
    lp = labelled_request_pairs(spark, base, ents=ents).where(F.col("a_id") != F.col("b_id"))
    won = F.col("label") == 1
    results = lp.groupBy(F.when(won, F.col("a_id")).otherwise(F.col("b_id")).alias("winner_id"), F.when(won, F.col("b_id")).otherwise(F.col("a_id")).alias("loser_id"))
    results = results.agg(F.count(F.lit(1)).alias("matches")).checkpoint(eager=True)
    sides = results.select(F.col("winner_id").alias("entity_id"), "matches", F.col("matches").alias("wins")).union(
        results.select("loser_id", "matches", F.lit(0).cast("long"))
    )
    played = sides.groupBy("entity_id").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))
    named = played.join(ents.select("entity_id", "name").hint("merge"), "entity_id")
    return named.join(strengths(results), "entity_id").select("entity_id", "name", "matches", "wins", "strength")
