"""Classify URLs with explicit rules, falling back to a tree of path templates learned per host.

The tree is built one path level at a time. Segments that look like numbers or hex ids, or that are
rare, become wildcards. Branches whose rate of unwanted pages is statistically indistinguishable
from that of their siblings are merged. A template is rejected if its labelled URLs are mostly
unwanted after smoothing towards the global rate. URLs are classified by traversing the tree, so
the wildcards also match paths not seen in the crawl. Everything runs as built-in aggregations and
joins over distinct paths, salted to handle skewed hosts and branches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.llm.documents import get_unused_column_name
from rentmart.operators.frames import union_by_name
from rentmart.operators.joins import lookup_join
from rentmart.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RARE, ALIKE, DEEPER = "*", "{alike}", "**"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    "(?<![0-9A-Za-z])(?=[A-Fa-f-]{0,32}[0-9])[0-9A-Fa-f][0-9A-Fa-f-]{15,}+"
)
_COUNT_COLUMNS = ("urls", "labelled", "unwanted")
_NODE_KEY = ["host", "template"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching on the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TreeSettings:
    # Segments with fewer URLs than this become wildcards.
    least_urls: int = 5
    # Branches with fewer labels than this are not compared with their siblings or merged.
    least_labels: int = 5
    # Merge branches within this many standard errors of their siblings' pooled unwanted rate.
    merge_within: float = 2.0
    # Weight of the prior (the unwanted rate across all hosts), as a pseudo-count of labels.
    smoothing: float = 2.0
    least_purity: float = 0.6
    # Maximum depth in path segments. Anything deeper collapses into a single wildcard.
    levels: int = 6


@dataclass(frozen=True)
class TemplateTree:
    """Materialized trees for all hosts. Nodes are keyed by ``host`` and path ``template``."""

    settings: TreeSettings
    # Per level, maps each ``segment`` to its child ``name``. Unlisted segments map to ``RARE``.
    branches: Sequence[DataFrame]
    # The nodes at which paths end, with their ``purity`` and ``rejected`` flag.
    leaves: DataFrame


def learn_templates(
    pages: DataFrame, is_unwanted: Column, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Build a template tree for each host from the ``url`` column of ``pages``.

    ``is_unwanted`` is a boolean label for each row, or null if the row is unlabelled. Every row is
    counted, including duplicates. A template with no labels is never rejected.
    """
    labels_df = pages.select(
        *_get_host_and_normalized_path(settings), is_unwanted.alias("label")
    )
    paths_df = labels_df.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("label").alias("labelled"),
        F.count_if("label").alias("unwanted"),
    )
    paths_df = materialize(paths_df, "path-shapes")
    global_rate = F.zeroifnull(F.try_divide(F.sum("unwanted"), F.sum("labelled")))
    max_depth, prior = paths_df.agg(
        F.zeroifnull(F.max(_path_depth())), global_rate
    ).first()
    branches = []

    def build_level(level_df: DataFrame, level: int) -> DataFrame:
        branches.append(_find_frequent_branches(level_df, settings))
        return branches[level]

    label_count = F.sum("labelled")
    prior_weight = settings.smoothing
    purity = F.try_divide(
        F.sum("unwanted") + prior_weight * prior, label_count + prior_weight
    )
    is_rejected = (label_count > 0) & (purity >= settings.least_purity)
    by_leaf = _walk(paths_df, max_depth, build_level).groupBy(*_NODE_KEY)
    leaves_df = by_leaf.agg(purity.alias("purity"), is_rejected.alias("rejected"))
    return TemplateTree(settings, branches, materialize(leaves_df, "templates"))


def with_url_verdicts(
    pages: DataFrame, tree: TemplateTree, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

    ``pages`` need not be the data the tree was trained on. ``page_id`` is only used to salt the
    join, distributing duplicate URLs across tasks.

    The longest matching rule applies, with ties going to the first. If no rule matches, a URL is
    blocked if its template is rejected and allowed otherwise, including when its host has no
    matching template. A null URL, or one without ``://``, has an empty host and path. URLs are
    never truncated, duplicate rows are preserved, existing columns with the added names are
    replaced, and empty input returns an empty DataFrame.
    """
    paths_df = materialize(
        pages.select(*_get_host_and_normalized_path(tree.settings)).distinct(),
        "path-shapes",
    )
    templates_df = _walk(
        paths_df, len(tree.branches), lambda _, level: tree.branches[level]
    )
    key_col = get_unused_column_name(pages, "key")
    match_col = get_unused_column_name(pages, "found")
    lookup_df = lookup_join(
        templates_df, tree.leaves, _NODE_KEY, spread_by="shape", how="inner"
    ).select(
        F.concat("host", "shape").alias(key_col),
        F.struct("template", "purity", "rejected").alias(match_col),
    )
    lookup_df = materialize(lookup_df, "judged-shapes")

    parsed_df = pages.withColumns(
        dict(zip(("host", "path"), parse_host_and_path(F.col("url"))))
    )
    host, path = F.col("host"), F.col("path")
    keyed_df = parsed_df.withColumn(
        key_col, F.concat(host, _normalize_path(path, tree.settings))
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    verdicts = [F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    new_columns = {
        "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
        "verdict": F.coalesce(
            *verdicts, F.when(F.col(match_col)["rejected"], BLOCK).otherwise(ALLOW)
        ),
        "template": F.col(match_col)["template"],
        "purity": F.col(match_col)["purity"],
    }
    # Pack the input columns into a struct so they cannot collide with the salting columns.
    salt = F.xxhash64("page_id", "url").alias("spread")
    packed_df = keyed_df.select(key_col, salt, F.struct("*").alias("page"))
    joined_df = lookup_join(packed_df, lookup_df, key_col, spread_by="spread").select(
        "page.*", match_col
    )
    return joined_df.withColumns(new_columns).drop(key_col, match_col)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and path (unchanged) that follow the first ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _normalize_path(path: Column, settings: TreeSettings) -> Column:
    """Replace hex ids, numbers and segments beyond the maximum depth with wildcards."""
    truncated = F.regexp_replace(
        path, f"(?s)^((?:/[^/]*+){{{settings.levels}}})/.*", f"$1/{DEEPER}"
    )
    return F.regexp_replace(
        F.regexp_replace(truncated, _HEX_ID_PATTERN, "{key}"), "[0-9]+", "{n}"
    )


def _get_host_and_normalized_path(settings: TreeSettings) -> tuple[Column, Column]:
    host, path = parse_host_and_path(F.col("url"))
    return host.alias("host"), _normalize_path(path, settings).alias("shape")


def _path_depth() -> Column:
    return F.size(F.split("shape", "/")) - 1


def _walk(
    paths_df: DataFrame,
    max_depth: int,
    get_branches: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Return normalized paths of at most ``max_depth`` segments, each with its ``template``.

    ``get_branches`` is called once per level. It receives the paths that continue at that level,
    each with its current node and next ``segment``, and the zero-based level index.
    """
    frontier_df = paths_df.withColumn("template", F.lit(""))
    completed_dfs = [frontier_df.filter(_path_depth() == 0)]
    child_template = F.concat("template", F.lit("/"), F.coalesce("name", F.lit(RARE)))
    for level in range(max_depth):
        segment = F.get(F.split("shape", "/"), level + 1)
        level_df = frontier_df.filter(_path_depth() > level).withColumn(
            "segment", segment
        )
        joined_df = lookup_join(
            level_df,
            get_branches(level_df, level),
            [*_NODE_KEY, "segment"],
            spread_by="shape",
        )
        frontier_df = materialize(
            joined_df.withColumn("template", child_template).drop("segment", "name"),
            "level",
        )
        completed_dfs.append(frontier_df.filter(_path_depth() == level + 1))
    return union_by_name(completed_dfs)


def _find_frequent_branches(level_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each node's frequent segments. ``name`` is the segment, or ``ALIKE`` if merged."""
    branches_df = level_df.groupBy(*_NODE_KEY, "segment").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
    branches_df = materialize(
        branches_df.filter(F.col("urls") >= settings.least_urls), "branches"
    )

    has_min_labels = F.col("labelled") >= settings.least_labels
    sibling_stats_df = (
        branches_df.filter(has_min_labels)
        .groupBy(*_NODE_KEY)
        .agg(
            F.count("*").alias("tested"),
            (F.sum("unwanted") / F.sum("labelled")).alias("share"),
        )
    )
    expected = F.col("labelled") * F.col("share")
    margin = settings.merge_within * F.sqrt(expected * (1 - F.col("share")))
    should_merge = (
        has_min_labels
        & (F.col("tested") > 1)
        & (F.abs(F.col("unwanted") - expected) <= margin)
    )
    names_df = lookup_join(
        branches_df, sibling_stats_df, _NODE_KEY, spread_by="segment"
    ).select(
        *_NODE_KEY,
        "segment",
        F.when(should_merge, ALIKE).otherwise(F.col("segment")).alias("name"),
    )
    return materialize(names_df, "branch-names")
