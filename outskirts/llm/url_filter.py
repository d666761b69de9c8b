"""URL filtering with static rules, falling back to a tree of path templates learned for each host.

The tree is built from labelled URLs, one path segment at a time. Numbers and ids become placeholders. Branches
that are rare, or whose labels do not differ significantly from their siblings', merge into the wildcard ``*``,
and their subtrees are pooled. Significant branches merge with siblings of similar purity. Every step is an
aggregation or a join keyed by branch, so a heavily skewed host is never processed in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm.text import lower_ascii, null_to_empty
from outskirts.operators.skew import LookupTable, salted_join
from outskirts.params import parse_positive_decimal, parse_positive_int
from outskirts.workspace import materialize, materialize_with_metrics

# Variable parts of a path segment: UUIDs, long hexadecimal ids and numbers.
ID_PATTERN = r"(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})(?![0-9a-z])"
NUMBER_PATTERN = "[0-9]+"

MAX_DEPTH = 6
MIN_SUPPORT = 5
SMOOTHING = 5.0
BLOCK_PURITY = 0.6

# Chi-squared critical value for one degree of freedom at p = 0.01.
CHI_SQUARED_THRESHOLD = 6.635

# Number of purity bands. Significant siblings in the same band are merged.
PURITY_BANDS = 4

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``allow`` or ``block`` the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree: the non-wildcard branches at each depth, the purity of each template, and the overall purity."""

    levels: list[LookupTable]
    purities: LookupTable
    prior: float
    max_depth: int

    def classify(self, urls: DataFrame) -> DataFrame:
        """Add ``template`` and ``purity`` to rows with ``host, path``. Unseen templates default to ``prior``."""
        df = _init_templates(urls, self.max_depth)
        for depth, branches in enumerate(self.levels):
            df = _extend_templates(df, depth, branches)
        wildcard_suffix = F.repeat(
            F.lit("/*"), F.greatest(F.size("segments") - len(self.levels), F.lit(0))
        )
        df = df.withColumn("template", F.concat("template", wildcard_suffix)).drop(
            "segments"
        )
        return self.purities.join(df, ["template"], "left").fillna(
            {"purity": self.prior}
        )


def parse_urls(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return ``keep_cols`` plus the lowercased ``host`` and the ``path``, both empty if ``url`` has no ``://``."""
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return df.select(*keep_cols, lower_ascii(host).alias("host"), path.alias("path"))


def fit_template_tree(
    labelled_urls: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_support: int = MIN_SUPPORT,
    smoothing: float = SMOOTHING,
) -> TemplateTree:
    """Fit a template tree on all ``url, is_bad`` rows. Null labels are ignored, and rows are not deduplicated.

    A node's purity is its fraction of bad URLs, smoothed with ``smoothing`` pseudo-counts at the purity of its parent
    (excluding the node, so no label counts twice). A branch needs ``min_support`` URLs to be significant. Anything
    deeper than ``max_depth`` is treated as part of the last segment. With no labels, all purities are 0.5.
    """
    max_depth = parse_positive_int("max_depth", max_depth)
    smoothing = parse_positive_decimal("smoothing", smoothing)
    urls = parse_urls(
        labelled_urls.filter("is_bad IS NOT NULL"), F.col("is_bad").cast("boolean")
    )
    paths, metrics = materialize_with_metrics(
        _init_templates(urls, max_depth)
        .groupBy("template", "segments")
        .agg(
            F.count("*").cast("double").alias("n"),
            F.count_if("is_bad").cast("double").alias("bad"),
        ),
        depth=F.max(F.size("segments")),
        n=F.expr("nvl(sum(n), 0)"),
        bad=F.expr("nvl(sum(bad), 0)"),
    )
    # Each path stores the totals and the prior of its template's parent.
    parent_cols = {"n": "all_n", "bad": "all_bad", "prior": "all_prior"}
    root_stats = metrics | {"prior": 0.5}
    paths = paths.withColumns(
        {column: F.lit(root_stats[name]) for name, column in parent_cols.items()}
    )
    levels = []
    for depth in range(metrics["depth"] or 0):
        is_active = F.size("segments") > depth
        parents = (
            _aggregate_purity(paths.filter(is_active), ["template"], smoothing)
            .drop("purity")
            .withColumnsRenamed(parent_cols)
        )
        active_paths = salted_join(
            paths.filter(is_active).drop(*parent_cols.values()), parents, ["template"]
        )
        paths = materialize(active_paths.unionByName(paths.filter(~is_active)))
        levels.append(
            LookupTable(
                _find_significant_branches(
                    paths.filter(is_active), depth, min_support, smoothing
                )
            )
        )
        paths = _extend_templates(paths, depth, levels[-1])
    purities = LookupTable(
        _aggregate_purity(paths, ["template"], smoothing).select("template", "purity")
    )
    return TemplateTree(
        levels, purities, (metrics["bad"] + 1) / (metrics["n"] + 2), max_depth
    )


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[Rule] = (),
    block_purity: float = BLOCK_PURITY,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, purity`` for every ``page_id, url`` row, even with nulls.

    The longest matching rule takes precedence (ties: first). If no rule matches, a URL is blocked when its
    template's purity is at least ``block_purity``. The rules compile to one expression, so keep the list short.
    """
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rule = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    verdict = F.coalesce(
        rule[1], F.when(F.col("purity") >= block_purity, "block").otherwise("allow")
    )
    return tree.classify(parse_urls(pages, "page_id")).select(
        "page_id",
        "host",
        "path",
        rule[0].alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def _init_templates(urls: DataFrame, max_depth: int) -> DataFrame:
    normalized_path = F.regexp_replace(
        F.regexp_replace("path", ID_PATTERN, "{id}"), NUMBER_PATTERN, "{n}"
    )
    segments = F.array_remove(
        F.split(F.btrim(normalized_path, F.lit("/")), "/+", max_depth), ""
    )
    return urls.withColumns({"template": F.col("host"), "segments": segments})


def _extend_templates(df: DataFrame, depth: int, branches: LookupTable) -> DataFrame:
    """Append the matching branch to each ``template`` whose path has a segment at ``depth``."""
    df = branches.join(
        df.withColumn("segment", F.get("segments", depth)),
        ["template", "segment"],
        "left",
    )
    branch = F.when(F.col("segment").isNotNull(), F.coalesce("branch", F.lit("*")))
    return df.withColumn("template", F.concat_ws("/", "template", branch)).drop(
        "segment", "branch"
    )


def _aggregate_purity(paths: DataFrame, keys: list[str], smoothing: float) -> DataFrame:
    """Group paths by ``keys`` and compute ``n, bad, prior, purity``."""
    prior = f"(max(all_bad) - sum(bad) + {smoothing} * max(all_prior)) / (max(all_n) - sum(n) + {smoothing}) AS prior"
    totals = paths.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.expr(prior)
    )
    return totals.withColumn(
        "purity", F.expr(f"(bad + {smoothing} * prior) / (n + {smoothing})")
    )


def _find_significant_branches(
    paths: DataFrame, depth: int, min_support: int, smoothing: float
) -> DataFrame:
    """Return ``template, segment, branch`` for segments whose labels differ significantly from their pooled siblings'."""
    segments = paths.withColumn("segment", F.get("segments", depth))
    chi_squared = "try_divide(all_n * pow(bad * all_n - all_bad * n, 2), n * (all_n - n) * all_bad * (all_n - all_bad))"
    significant = materialize(
        _aggregate_purity(
            segments, ["template", "segment", "all_n", "all_bad"], smoothing
        )
        .filter(f"n >= {min_support} AND {chi_squared} > {CHI_SQUARED_THRESHOLD}")
        .selectExpr(
            "template",
            "segment",
            f"least(floor(purity * {PURITY_BANDS}), {PURITY_BANDS - 1}) AS band",
        )
    )
    name_sql = "if(count(*) = 1, min(segment), concat('{', min(segment), ' and ', count(*) - 1, ' more}')) AS branch"
    branch_names = significant.groupBy("template", "band").agg(F.expr(name_sql))
    return salted_join(significant, branch_names, ["template", "band"]).drop("band")
