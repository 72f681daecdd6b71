"""Taxon-level filters and change-log lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planktide.functions import text
from planktide.operators.sinks import cut_lineage

# Phytoplankton groups left out of the species-level tables.
PHYTO_EXCLUDED_GROUPS = ("Ciliate", "Other")
# Zooplankton groups kept in the species-level tables, plus names containing this pattern.
ZOO_INCLUDED_GROUPS = ("Copepod", "Ciliophora", "Cladoceran")
ZOO_NAME_PATTERN = "Dolio"
# Copepod orders merged into the group Copepod, and the recoding of Ciliophora.
COPEPOD_ORDERS = ("Calanoid", "Cyclopoid", "Poecilostomatoida", "Harpacticoid")
CILIOPHORA, TINTINNID = "Ciliophora", "Tintinnid"
# Species-level exclusion regexes (the dot is any character).
PHYTO_SPECIES_PATTERNS = ("/", "cf.", "complex", "type")
ZOO_SPECIES_PATTERNS = ("cf.", "grp")
# The species value that marks a genus-level entry.
GENUS_ONLY_SPECIES = "spp."


def changed_taxa(log: DataFrame) -> DataFrame:
    """Log rows whose name differs from its parent; a null on either side drops the row."""
    return log.filter(F.col("TaxonName") != F.col("ParentName"))


def changed_names(log: DataFrame) -> DataFrame:
    """Distinct names of ``changed_taxa``: the tracked taxa of a survey."""
    return changed_taxa(log).select("TaxonName").distinct()


def stable_observations(obs: DataFrame, changed: DataFrame) -> DataFrame:
    """Observations whose raw name is not tracked; a null name counts as stable."""
    return obs.join(changed.select("TaxonName"), "TaxonName", "left_anti")


def tracked_observations(obs: DataFrame, changed: DataFrame) -> DataFrame:
    """Observations whose raw name is a tracked name."""
    return obs.join(changed.select("TaxonName"), "TaxonName", "left_semi")


def flag_tracked(obs: DataFrame, changed: DataFrame, out: str = "tracked") -> DataFrame:
    """Add a boolean: does the raw name equal a tracked name (null names: false)."""
    names = changed.select(F.col("TaxonName").alias("_tn")).distinct().withColumn("_hit", F.lit(True))
    j = obs.join(names, obs["TaxonName"] == names["_tn"], "left")
    return j.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_tn", "_hit")


def exclude_groups(df: DataFrame, groups: Iterable[str] = PHYTO_EXCLUDED_GROUPS) -> DataFrame:
    """Drop rows whose group is one of ``groups``; a null group is kept."""
    return df.filter(text.not_in("TaxonGroup", groups))


def include_groups(df: DataFrame, groups: Iterable[str] = ZOO_INCLUDED_GROUPS,
                   name_pattern: str = ZOO_NAME_PATTERN) -> DataFrame:
    """Keep rows whose group is one of ``groups`` or whose raw name matches ``name_pattern``."""
    in_group = F.coalesce(F.col("TaxonGroup").isin(list(groups)), F.lit(False))
    return df.filter(in_group | text.matches_any("TaxonName", [name_pattern]))


def species_level(patterns: Iterable[str]):
    """Predicate: species present, not exactly ``spp.``, matching none of ``patterns``."""
    sp = F.col("Species")
    return sp.isNotNull() & (sp != GENUS_ONLY_SPECIES) & text.matches_none(sp, patterns)


def filter_species_level(df: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Keep species-level rows (see ``species_level``)."""
    return df.filter(species_level(patterns))


def exclude_names(df: DataFrame, patterns: Iterable[str], column: str = "TaxonName") -> DataFrame:
    """Drop rows whose name matches any pattern; a null name is kept."""
    return df.filter(text.matches_none(column, patterns))


def species_filter_reason(patterns: Iterable[str]):
    """First species-level rule a row fails: null_species, exact_spp, pattern, or kept."""
    sp = F.col("Species")
    return (F.when(sp.isNull(), F.lit("null_species"))
            .when(sp == GENUS_ONLY_SPECIES, F.lit("exact_spp"))
            .when(text.matches_any(sp, patterns), F.lit("pattern"))
            .otherwise(F.lit("kept")))


def attach_start_dates(obs: DataFrame, log: DataFrame, on: str = "TaxonName") -> DataFrame:
    """Add ``StartDate`` looked up by ``on`` in the whole log; each matching log row counts.

    No broadcast is forced: Spark broadcasts the log when its scan statistics put it
    under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    dates = log.select(F.col("TaxonName").alias("_lk"), "StartDate")
    j = obs.join(dates, obs[on] == dates["_lk"], "left")
    return j.drop("_lk")


def recode_ciliophora(c="TaxonGroup"):
    return text.recode(c, [CILIOPHORA], TINTINNID)


def merge_copepod_orders(c="TaxonGroup"):
    return text.recode(c, COPEPOD_ORDERS, "Copepod")


def follow_parents(parents: DataFrame, scope: str = "survey", name: str = "TaxonName",
                   parent: str = "ParentName", checkpoint_every: int = 4) -> DataFrame:
    """Follow each name's parent links within its ``scope`` to the coarsest name reached.

    ``parents`` holds one row per scope and name with its (nullable) parent. A step
    goes from a name to its parent when the parent differs from the name; the walk
    stops at a name without a different parent (the root is that name), at a parent
    that is not itself listed (the root is that parent; the step counts), or on
    reaching a name already on the path (``cyclic``, no root). Adds ``root_name``,
    ``depth`` (steps taken) and ``cyclic``.

    Each round advances every unfinished walk by one link with a join against the
    parent table, so the number of rounds is the longest chain, not the number of
    names; lineage is cut every ``checkpoint_every`` rounds.
    """
    links = parents.select(F.col(scope).alias("_s"), F.col(name).alias("_n"), F.col(parent).alias("_p"))
    listed = parents.select(F.col(scope).alias("_s"), F.col(name).alias("_q"), F.lit(True).alias("_listed"))
    step = (links.join(listed, (links["_s"] == listed["_s"]) & (links["_p"] == listed["_q"]), "left")
            .select(links["_s"], "_n", "_p", F.coalesce("_listed", F.lit(False)).alias("_listed")))
    walks = parents.select(F.col(scope), F.col(name), F.col(name).alias("_cur"), F.lit(0).alias("depth"),
                           F.array(F.col(name)).alias("_path"))
    done = []
    rounds = 0
    while True:
        j = walks.join(step, (walks[scope] == step["_s"]) & (walks["_cur"] == step["_n"]), "left")
        p = F.col("_p")
        stops_here = p.isNull() | (p == F.col("_cur"))
        moved = F.col("depth") + 1
        state = (F.when(stops_here, F.lit("root_here"))
                 .when(~F.col("_listed"), F.lit("root_parent"))
                 .when(F.array_contains("_path", p), F.lit("cyclic"))
                 .otherwise(F.lit("walking")))
        j = j.select(scope, name, "_cur", "depth", "_path", "_p", state.alias("_state"))
        j = cut_lineage(j) if rounds % checkpoint_every == checkpoint_every - 1 else j
        finished = j.filter(F.col("_state") != "walking").select(
            scope, name,
            F.when(F.col("_state") == "root_here", F.col("_cur"))
             .when(F.col("_state") == "root_parent", F.col("_p")).alias("root_name"),
            F.when(F.col("_state") == "root_here", F.col("depth")).otherwise(moved).cast("int").alias("depth"),
            (F.col("_state") == "cyclic").alias("cyclic"))
        done.append(finished)
        walks = j.filter(F.col("_state") == "walking").select(
            scope, name, F.col("_p").alias("_cur"), moved.alias("depth"),
            F.array_append("_path", F.col("_p")).alias("_path"))
        rounds += 1
        if walks.isEmpty():
            break
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out
