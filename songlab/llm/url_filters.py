"""Allow or block URLs by explicit rules, falling back to path templates learned from labels.

Each host's paths form a tree. Numbers and ids in a segment become wildcards. At each level, top
down, branches that do not differ significantly from their siblings merge into ``*``, and the rest
are grouped by similar bad-label rate. A template is blocked if, after smoothing, nearly all of its
labelled URLs are bad. The tree is built from aggregated counts per path shape, not individual URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
    when,
)

from songlab.llm import columns
from songlab.llm.quality_rules import SYMBOL_PATTERN, QualityThresholds
from songlab.operators.joins import Lookup
from songlab.sources.storage import checkpoint
from songlab.sources.tables import stage_table

ALLOW, BLOCK = "allow", "block"

# Patterns for the variable parts of a path and their wildcards, in replacement order.
WILDCARDS = {
    r"(?i)\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b": "{id}",
    r"(?i)\b(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{12,}+\b": "{id}",
    r"[0-9]+": "{n}",
}

# Words that mark a host or path as gambling, pharmacy, adult or advertising spam.
SPAM_WORDS = (
    "casino",
    "bets",
    "poker",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_RATE_BANDS = 4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path in one text, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return whether the ``host`` and ``path`` columns match this rule."""
        host = concat(lit("."), "host")
        return host.endswith(f".{self.host}") & col("path").startswith(self.path)


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for merging branches and blocking templates.

    A branch is significant if its bad-label rate is at least ``min_z`` standard errors from its
    siblings'. Purity is a template's bad-label rate, smoothed towards its host's rate with a
    pseudo-count of ``smoothing``; the host rate is in turn smoothed towards the corpus rate. The
    segment at level ``depth`` holds the remainder of the path.
    """

    min_z: float = 3.0
    smoothing: float = 4.0
    min_purity: float = 0.8
    depth: int = 6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify rows of (page_id, url, bad), where ``bad`` is a nullable label.

    Returns page_id, host, path, rule, verdict, template and purity for every row. The longest
    matching rule applies, with ties broken by list order. If none matches, ``rule`` is null and
    the template's purity determines the verdict.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A to Z lower-cased,
    and the path from there to ``?``, ``#`` or the end. Both are empty for a null url or one without
    ``://``. If there are no labels, purity is 0. Duplicate rows and rows with a null page_id are
    treated like any other. Other columns are ignored.
    """
    url = columns.text_or_empty("url")
    urls = stage_table(
        pages.select(
            "page_id",
            columns.ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
            regexp_extract(url, _URL_PATTERN, 2).alias("path"),
            col("bad").cast("boolean"),
        )
    ).withColumn("shape", struct("host", _generalise_path(col("path")).alias("path")))
    scored_urls = Lookup.build(_learn_templates(urls, tree), "shape").attach(urls)

    def get_rule_field(field: str) -> Column:
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
        values = [when(rule.fits(), getattr(rule, field)) for rule in sorted_rules]
        return coalesce(*values, lit(None).cast("string"))

    learned_verdict = when(col("purity") >= tree.min_purity, BLOCK).otherwise(ALLOW)
    verdicts = {
        "rule": get_rule_field("name"),
        "verdict": coalesce(get_rule_field("verdict"), learned_verdict),
    }
    return scored_urls.withColumns(verdicts).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def weak_label(
    url: Column, html: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return a heuristic label: bad if the URL has a spam word or the text has too many symbols.

    Use it when no human label exists. It is null if ``html`` is null and the URL has no spam word.
    """
    is_spam = url.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")

    def exceeds_symbol_ratio(text: Column) -> Column:
        n_words = columns.count_matches(text)
        return (
            100 * columns.count_matches(text, SYMBOL_PATTERN)
            > thresholds.max_symbol_percent * n_words
        )

    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w{1,10};"
    visible_text = regexp_replace(html, markup_pattern, " ")
    return when(is_spam, True).otherwise(
        columns.let(visible_text, exceeds_symbol_ratio)
    )


def _generalise_path(path: Column) -> Column:
    for pattern, wildcard in WILDCARDS.items():
        path = regexp_replace(path, pattern, wildcard)
    return path


def _sum_label_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("n_labelled", "n_bad")]


def _learn_templates(urls: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Map each shape (a host and generalised path) to its template and the template's purity."""
    shapes = checkpoint(
        urls.groupBy("shape")
        .agg(count("bad").alias("n_labelled"), count_if("bad").alias("n_bad"))
        .withColumn("node", struct("shape.host", lit("").alias("template")))
    )
    segments = split("shape.path", "/", tree.depth + 1)
    n_labelled, n_bad, max_segments = shapes.agg(
        *_sum_label_counts(), F.max(size(segments))
    ).first()
    for level in range(1, max_segments or 1):
        shapes = _assign_child_nodes(shapes, get(segments, level), tree)

    def smooth_rate(prior: Column | float) -> Column:
        return (col("n_bad") + tree.smoothing * prior) / (
            col("n_labelled") + tree.smoothing
        )

    templates = shapes.groupBy("node", "node.host").agg(*_sum_label_counts())
    host_rate = smooth_rate(n_bad / n_labelled if n_labelled else 0.0).alias(
        "host_rate"
    )
    hosts = (
        templates.groupBy("host").agg(*_sum_label_counts()).select("host", host_rate)
    )
    purity = smooth_rate(col("host_rate")).alias("purity")
    purities = Lookup.build(hosts, "host").attach(templates).select("node", purity)
    return (
        Lookup.build(purities, "node")
        .attach(shapes)
        .select("shape", "node.template", "purity")
    )


def _assign_child_nodes(
    shapes: DataFrame, segment: Column, tree: TemplateTreeConfig
) -> DataFrame:
    """Assign each shape that has this segment to the child node for its merged branch."""
    shapes = shapes.withColumn("branch", struct("node", segment.alias("segment")))
    branches = (
        shapes.filter(isnotnull(segment))
        .groupBy("node", "branch")
        .agg(*_sum_label_counts())
    )
    suffix = coalesce(concat(lit("/"), "name"), when(isnotnull(segment), "/*"), lit(""))
    node = struct("node.host", concat("node.template", suffix).alias("template"))
    named_shapes = Lookup.build(_branch_names(branches, tree), "branch").attach(shapes)
    return checkpoint(
        named_shapes.select("shape", "n_labelled", "n_bad", node.alias("node"))
    )


def _branch_names(branches: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Name the branches that are significant in a two-proportion z-test or have no siblings."""
    nodes = branches.groupBy("node").agg(
        *_sum_label_counts("all_"), count("*").alias("n_branches")
    )
    count_columns = ("n_labelled", "n_bad", "all_n_labelled", "all_n_bad")
    branch_total, branch_bad, node_total, node_bad = (
        col(name).cast("double") for name in count_columns
    )
    marginal_product = (
        branch_total * (node_total - branch_total) * node_bad * (node_total - node_bad)
    )
    z_squared = try_divide(
        node_total * (branch_bad * node_total - branch_total * node_bad) ** 2,
        marginal_product,
    )
    rate_band = F.round(try_divide(branch_bad, branch_total) * _RATE_BANDS)
    retained_branches = checkpoint(
        Lookup.build(nodes, "node")
        .attach(branches)
        .filter((z_squared >= tree.min_z**2) | (col("n_branches") == 1))
        .select("branch", struct("node", rate_band.alias("band")).alias("group"))
    )
    first_segment = F.min("branch.segment")
    name = when(count("*") == 1, first_segment).otherwise(
        format_string("{%s,...}", first_segment)
    )
    name_lookup = Lookup.build(
        retained_branches.groupBy("group").agg(name.alias("name")), "group"
    )
    return name_lookup.attach(retained_branches).select("branch", "name")
