"""Key and reference rules of the league tables.

Every foreign key of the same parent is stacked into one (table, row key,
column, value) relation and checked with a single anti-join against the
parent's keys, so each parent is joined once whatever the number of
references to it.  Repeated keys of all tables are one grouped count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources.schemas import KEYS

# child table -> [(column, parent table)]
REFERENCES: dict[str, list[tuple[str, str]]] = {
    "teams": [("home_venue_id", "venues")],
    "players": [("team_id", "teams")],
    "fixtures": [("venue_id", "venues"), ("team1_id", "teams"), ("team2_id", "teams"),
                 ("venue_team_id", "teams"), ("toss_winner_id", "teams"), ("winner_id", "teams")],
    "scorecards": [("player_id", "players"), ("match_id", "fixtures")],
    "predictions": [("match_id", "fixtures"), ("predicted_winner_id", "teams")],
    "player_predictions": [("player_id", "players"), ("match_id", "fixtures")],
}
CHECKED_TABLES = ("venues", "teams", "players", "fixtures", "scorecards", "predictions", "player_predictions")


def _violation(df: DataFrame, table: str, rule: Column | str) -> DataFrame:
    r = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("row_key"), r.alias("rule"))


def integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, rule) for every stored row breaking a key or reference rule."""
    parts: list[DataFrame] = []

    by_parent: dict[str, list[DataFrame]] = {}
    for child, refs in REFERENCES.items():
        for parent in dict.fromkeys(parent for _, parent in refs):
            columns = [F.struct(F.lit(c).alias("column"), F.col(c).alias("ref")) for c, p in refs if p == parent]
            by_parent.setdefault(parent, []).append(tables[child].select(
                F.lit(child).alias("table_name"), F.col(KEYS[child]).alias("row_key"), F.inline(F.array(*columns)))
                .where("ref is not null"))
    for parent, refs in by_parent.items():
        keys = tables[parent].select(F.col(KEYS[parent]).alias("ref"))
        missing = reduce(DataFrame.unionByName, refs).join(keys, "ref", "left_anti")
        parts.append(missing.select("table_name", "row_key",
                                    F.concat(F.lit("missing_parent:"), F.col("column")).alias("rule")))

    fx = tables["fixtures"]
    parts.append(_violation(fx.where(F.col("team1_id") == F.col("team2_id")), "fixtures", "same_teams"))
    w = F.col("winner_id")
    parts.append(_violation(fx.where(w.isNotNull() & (w != F.col("team1_id")) & (w != F.col("team2_id"))),
                            "fixtures", "outsider_winner"))

    all_keys = reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(t).alias("table_name"), F.col(KEYS[t]).alias("row_key")) for t in CHECKED_TABLES])
    parts.append(all_keys.where(F.col("row_key").isNotNull()).groupBy("table_name", "row_key")
                 .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                 .select("table_name", "row_key", F.lit("repeated_key").alias("rule")))

    sc = (tables["scorecards"].select("scorecard_id", "player_id", "match_id")
          .join(tables["players"].select("player_id", "team_id"), "player_id")
          .join(fx.select("match_id", "team1_id", "team2_id"), "match_id"))
    t = F.col("team_id")
    outside = t.isNull() | ~F.coalesce((t == F.col("team1_id")) | (t == F.col("team2_id")), F.lit(False))
    parts.append(_violation(sc.where(outside), "scorecards", "not_in_match"))

    return reduce(DataFrame.unionByName, parts).distinct()


def _duck_refs() -> str:
    out = []
    for child, refs in REFERENCES.items():
        key = KEYS[child]
        for c, parent in refs:
            out.append(f"SELECT '{child}' AS table_name, {key} AS row_key, 'missing_parent:{c}' AS rule "
                       f"FROM {child} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {KEYS[parent]} FROM {parent} "
                       f"WHERE {KEYS[parent]} IS NOT NULL)")
    return "\nUNION ALL\n".join(out)


def _duck_repeats() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, {KEYS[t]} AS row_key, 'repeated_key' AS rule FROM {t} "
        f"WHERE {KEYS[t]} IS NOT NULL GROUP BY {KEYS[t]} HAVING count(*) > 1" for t in CHECKED_TABLES)


INTEGRITY_CHECK_SQL = f"""
SELECT DISTINCT * FROM (
{_duck_refs()}
UNION ALL
SELECT 'fixtures', match_id, 'same_teams' FROM fixtures WHERE team1_id = team2_id
UNION ALL
SELECT 'fixtures', match_id, 'outsider_winner' FROM fixtures
WHERE winner_id IS NOT NULL AND winner_id <> team1_id AND winner_id <> team2_id
UNION ALL
{_duck_repeats()}
UNION ALL
SELECT 'scorecards', s.scorecard_id, 'not_in_match'
FROM scorecards s JOIN players p USING (player_id) JOIN fixtures f USING (match_id)
WHERE p.team_id IS NULL OR NOT coalesce(p.team_id = f.team1_id OR p.team_id = f.team2_id, false)
)
"""
