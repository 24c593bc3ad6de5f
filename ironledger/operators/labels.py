"""Muscle-group labels for exercises.

Labels come from, in order of precedence: labels stored earlier (hand edits
and rows kept from previous loads), a seed table keyed by system exercise id,
and an ordered list of name rules. Forced overrides are applied last on every
load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironledger.functions.kinds import trim_ws

LABEL_COLUMNS = ("muscle_group", "movement", "is_compound")
DEFAULT_LABEL = ("Other", "other", False)

_RULE_CACHE: dict = {}


def _rule_rows(rules: DataFrame) -> list:
    """The rule rows in rule order, read once per rules DataFrame."""
    key = id(rules)
    cached = _RULE_CACHE.get(key)
    if cached is not None and cached[0] is rules:
        return cached[1]
    rows = rules.orderBy("rule_no").collect()
    _RULE_CACHE[key] = (rules, rows)
    return rows


def rule_label(name: Column, rules: DataFrame) -> Column:
    """The label struct of the lowest-numbered rule matching ``name``.

    ``exact`` rules compare the name as is; ``pattern`` rules search their
    regular expression in the lower-cased name. A blank name matches nothing.
    """
    ordered = _rule_rows(rules)
    lowered = F.lower(name)
    label = F.struct(
        F.lit(DEFAULT_LABEL[0]).alias("muscle_group"),
        F.lit(DEFAULT_LABEL[1]).alias("movement"),
        F.lit(DEFAULT_LABEL[2]).alias("is_compound"),
    )
    for rule in reversed(ordered):
        if rule["match_kind"] == "exact":
            hit = name == F.lit(rule["pattern"])
        elif rule["match_kind"] == "pattern":
            hit = lowered.rlike(rule["pattern"])
        else:
            continue
        label = F.when(
            hit,
            F.struct(
                F.lit(rule["muscle_group"]).alias("muscle_group"),
                F.lit(rule["movement"]).alias("movement"),
                F.lit(rule["is_compound"]).cast("boolean").alias("is_compound"),
            ),
        ).otherwise(label)
    blank = name.isNull() | (trim_ws(name) == "")
    return F.when(blank, F.struct(
        F.lit(DEFAULT_LABEL[0]).alias("muscle_group"),
        F.lit(DEFAULT_LABEL[1]).alias("movement"),
        F.lit(DEFAULT_LABEL[2]).alias("is_compound"),
    )).otherwise(label)


def classify_exercises(exercises: DataFrame, rules: DataFrame, scope=("athlete_id",)) -> DataFrame:
    """Label each exercise name by the ordered name rules."""
    label = rule_label(F.col("canonical_name"), rules)
    return exercises.select(*scope, "eid", "canonical_name", label.alias("_label")).select(
        *scope, "eid", "canonical_name", *[F.col(f"_label.{c}").alias(c) for c in LABEL_COLUMNS]
    )


def latest_hand_edits(overrides: DataFrame) -> DataFrame:
    """One hand edit per exercise id, the latest edited_at winning."""
    edits = overrides.filter(F.col("kind") == "hand_edit")
    return edits.groupBy("eid").agg(
        F.max_by(F.struct(*LABEL_COLUMNS), F.col("edited_at")).alias("_label")
    ).select("eid", *[F.col(f"_label.{c}").alias(c) for c in LABEL_COLUMNS])


def forced_labels(overrides: DataFrame) -> DataFrame:
    """One forced label per exercise id (the latest edit if several)."""
    forced = overrides.filter(F.col("kind") == "forced")
    return forced.groupBy("eid").agg(
        F.max_by(F.struct(*LABEL_COLUMNS), F.col("edited_at")).alias("_label")
    ).select(
        "eid",
        F.col("_label.muscle_group").alias("_f_group"),
        F.col("_label.movement").alias("_f_movement"),
        F.col("_label.is_compound").alias("_f_compound"),
    )


def merge_muscle_map(
    exercises: DataFrame,
    classified: DataFrame,
    seed: DataFrame,
    overrides: DataFrame,
    stored: DataFrame | None = None,
    scope=("athlete_id",),
) -> DataFrame:
    """Insert-if-absent label map, then forced labels on top.

    Precedence per exercise: a hand edit, then a row kept from an earlier load
    (``stored``), then the seed row for the id, then the rule label. Forced
    overrides replace group and movement, and the compound flag when they give
    one. Running the merge on its own output changes nothing.
    """
    keys = [*scope, "eid"]
    base = exercises.select(*keys)

    def pick(df: DataFrame, prio: int, on: list[str]) -> DataFrame:
        return base.join(df, on, "inner").select(
            *keys, F.lit(prio).alias("_prio"), *[F.col(c) for c in LABEL_COLUMNS]
        )

    candidates = pick(latest_hand_edits(overrides), 0, ["eid"])
    if stored is not None:
        candidates = candidates.unionByName(pick(stored.select(*keys, *LABEL_COLUMNS), 1, keys))
    candidates = candidates.unionByName(pick(seed.select("eid", *LABEL_COLUMNS), 2, ["eid"]))
    candidates = candidates.unionByName(
        pick(classified.select(*keys, *LABEL_COLUMNS), 3, keys)
    )
    chosen = candidates.groupBy(*keys).agg(
        F.min_by(F.struct(*LABEL_COLUMNS), F.col("_prio")).alias("_label")
    ).select(*keys, *[F.col(f"_label.{c}").alias(c) for c in LABEL_COLUMNS])
    forced = forced_labels(overrides)
    merged = chosen.join(forced, "eid", "left")
    return merged.select(
        *keys,
        F.coalesce(F.col("_f_group"), F.col("muscle_group")).alias("muscle_group"),
        F.coalesce(F.col("_f_movement"), F.col("movement")).alias("movement"),
        F.when(F.col("_f_group").isNotNull() & F.col("_f_compound").isNotNull(), F.col("_f_compound"))
        .otherwise(F.col("is_compound"))
        .alias("is_compound"),
    )


def keep_stored_map(merged: DataFrame, stored: DataFrame | None, scope=("athlete_id",)) -> DataFrame:
    """Stored map rows of exercises no longer present stay in the map."""
    if stored is None:
        return merged
    keys = [*scope, "eid"]
    gone = stored.select(*keys, *LABEL_COLUMNS).join(merged.select(*keys), keys, "left_anti")
    return merged.unionByName(gone)


def enrich_exercises(exercises: DataFrame, muscle_map: DataFrame, scope=("athlete_id",)) -> DataFrame:
    """Each exercise with the labels of its map row; equipment is never filled."""
    keys = [*scope, "eid"]
    return exercises.join(muscle_map.select(*keys, *LABEL_COLUMNS), keys, "left").select(
        *keys,
        "canonical_name",
        "is_system",
        *LABEL_COLUMNS,
        F.lit(None).cast("string").alias("equipment"),
    )
