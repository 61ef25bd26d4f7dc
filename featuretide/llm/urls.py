"""Filter URLs using static rules and a per-host tree of path templates learned from labelled pages."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretide.llm.batches import named
from featuretide.operators.features import union_all
from featuretide.operators.joins import join_lookup
from featuretide.workspace import materialize, materialize_and_clean_up

ALLOW, BLOCK = "allow", "block"
WILDCARD, ANY_DEPTH = "*", "**"
# Patterns for the variable parts of a path segment, and the placeholders that replace them in a template.
VARIABLE_PARTS = ((r"(?i)\b(?=[a-f-]{0,15}\d)[0-9a-f-]{16,}+", "{id}"), (r"\d+", "{n}"))

# Keywords for gambling, pharmacy and adult spam.
SPAM_WORDS = ("casino", "bets", "betting", "jackpot", "pills", "viagra", "porn", "xxx")

_COUNTS = ("pages", "labelled", "unwanted")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for splitting the branches of a host's tree and for rejecting templates."""

    # A branch is split from its siblings if it has `min_support` labels and its unwanted rate differs from theirs by
    # both `min_z_score` standard errors and `min_difference`. An only child needs `min_support` pages instead.
    min_support: int = 5
    min_z_score: float = 3.0
    min_difference: float = 0.1
    # Maximum template depth without labels. A template grows past it only while its deeper pages have
    # `min_support` labels. With fewer, no split is possible, so the rest of the path collapses into one wildcard.
    max_depth: int = 6
    # Purity is the fraction of unwanted pages, smoothed towards the host's rate with this pseudocount. The host's
    # rate is in turn smoothed towards `base_rate`.
    smoothing: float = 3.0
    base_rate: float = 0.1
    reject_purity: float = 0.7


def extract_host(url: Column) -> Column:
    """Extract the text from the first "://" to "/", "?" or "#", lowercasing ASCII only. Empty if there is none."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to "?" or "#". Empty if the URL is null or has no "://"."""
    return _url_part(url, 2)


def looks_unwanted(html: Column) -> Column:
    """Return a weak label for an unlabelled page: true if its text has a spam keyword or a high symbol ratio."""
    text = F.regexp_replace(html, r"<[^<>]*+>|&\w{1,8};", " ")
    symbol_count = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|!]++", ""))
    return text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b") | (
        20 * symbol_count.cast("long") > F.length(text)
    )


def filter_urls(
    pages: DataFrame,
    unwanted: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    *,
    url_col: str = "url",
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each URL by its longest matching rule, falling back to the purity of its template.

    Templates are learned from all pages. A page's label is its rule's verdict or, if no rule matches, `unwanted`,
    which is null for an unlabelled page. Returns the columns in `keep`, plus `host`, `path`, `rule`, `verdict`,
    `template` and `purity`.

    Every input row, including duplicates, is counted and produces one output row. URLs that are null or have no "://"
    share the empty host and path. Without any labels, purity equals the base rate. Ties in rule length go to the
    first rule. A result column replaces a `keep` column of the same name.
    """
    url = named(url_col).cast("string")
    result_cols = ("host", "path", "rule", "verdict", "template", "purity")
    kept = F.struct(*(named(name) for name in keep if name.lower() not in result_cols))
    urls = pages.select(kept, unwanted, extract_host(url), extract_path(url)).toDF(
        "kept", "unwanted", "host", "path"
    )
    urls = urls.withColumns(
        {"ruling": _match_longest_rule(rules), "shape": _normalize_path(F.col("path"))}
    )
    label = F.coalesce(F.col("ruling.verdict") == BLOCK, F.col("unwanted"))
    templates = path_templates(
        urls.select("host", "shape", label.alias("label")), settings
    )
    predicted = F.when(F.col("purity") >= settings.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    scored = join_lookup(urls.drop("unwanted"), templates, ["host", "shape"])
    scored = scored.withColumns(
        {
            "rule": F.col("ruling.name"),
            "verdict": F.coalesce("ruling.verdict", predicted),
        }
    )
    return scored.select("kept.*", *result_cols)


def path_templates(labelled: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn the `template` and its `purity` for each (host, shape) from pages with (host, shape, label).

    The trees of all hosts are built together by aggregating counts per branch. Merged branches share their subtrees
    from then on. Each iteration advances to the next split at any depth, so a long path takes no more iterations than
    a short one. A host's rows are never collected into a single task.
    """

    def compute() -> DataFrame:
        counts = [F.count("*"), F.count("label"), F.count_if("label")]
        leaves = labelled.groupBy("host", "shape").agg(
            *(count.alias(name) for count, name in zip(counts, _COUNTS))
        )
        pending = materialize(leaves.withColumn("template", F.lit("")))
        finished = []
        while not finished or not pending.isEmpty():
            extended = materialize(_extend_templates(pending, settings))
            finished.append(extended.filter("finished"))
            pending = extended.filter("NOT finished").drop("finished")
        return _with_purity(union_all(finished), settings)

    return materialize_and_clean_up(labelled.sparkSession, compute)


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _normalize_path(path: Column) -> Column:
    """Replace the variable parts of a path with placeholders and strip trailing slashes."""
    for pattern, placeholder in VARIABLE_PARTS:
        path = F.regexp_replace(path, pattern, placeholder)
    return F.rtrim(path, F.lit("/"))


def _aggregate_counts(
    df: DataFrame, keys: Sequence[str], prefix: str = ""
) -> DataFrame:
    sums = [F.sum(name).alias(prefix + name) for name in _COUNTS]
    return df.groupBy(*keys).agg(F.count("*").alias(f"{prefix}rows"), *sums)


def _extend_templates(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each leaf's template to the next split, and flag whether it is `finished`."""
    segments = F.regexp_extract_all("shape", F.lit("/([^/]*)"))
    depth = F.regexp_count("template", F.lit("/"))
    # Hash the template to avoid copying it for each segment below it.
    node = F.sha2(F.concat("host", "template"), 256)
    keyed = leaves.withColumns({"node": node, "segments": segments, "reached": depth})
    exploded = keyed.select(
        "node", "reached", *_COUNTS, F.posexplode("segments").alias("level", "segment")
    )
    branches = materialize(
        _label_branches(exploded.filter("level >= reached"), settings)
    )

    # Above a node's first split or collapse, each level has one branch name. These form the common prefix (`stem`).
    levels = branches.groupBy("node", "level").agg(
        F.min("name").alias("name"), F.expr("any(apart OR folded) AS ends")
    )
    stems = levels.groupBy("node").agg(
        F.coalesce(
            F.min(F.when(F.col("ends"), F.col("level"))), F.max("level") + 1
        ).alias("level"),
        F.sort_array(F.collect_list(F.struct("level", "name"))).alias("stem"),
    )
    stems = materialize(
        stems.withColumn(
            "stem", F.filter("stem", lambda x: x["level"] < F.col("level"))["name"]
        )
    )
    with_stem = join_lookup(keyed, stems, ["node"], "left").withColumn(
        "segment", F.get("segments", F.col("level"))
    )
    with_stem = with_stem.withColumn(
        "stem", F.slice("stem", 1, F.size("segments") - F.col("reached"))
    )
    extended = join_lookup(
        with_stem,
        branches.filter("apart OR folded"),
        ["node", "level", "segment"],
        "left",
    )
    next_segment = F.when(
        F.col("segment").isNotNull(), F.coalesce("name", F.lit(WILDCARD))
    )
    finished = F.get("segments", F.col("level") + 1).isNull() | F.col(
        "folded"
    ).eqNullSafe(True)
    extended = extended.withColumn(
        "template", F.concat_ws("/", "template", "stem", next_segment)
    )
    return extended.select(*leaves.columns, finished.alias("finished"))


def _label_branches(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign each segment its template `name`, and flag split (`apart`) and collapsed (`folded`) branches."""
    parent_keys = ["node", "level"]
    branch_keys = ["node", "level", "segment"]
    branches = materialize(_aggregate_counts(segments, branch_keys))
    branches = join_lookup(
        branches, _aggregate_counts(branches, parent_keys, "fork_"), parent_keys
    )

    n_branch = F.col("labelled")
    n_rest = F.col("fork_labelled") - F.col("labelled")
    sibling_rate = F.try_divide(F.col("fork_unwanted") - F.col("unwanted"), n_rest)
    difference = F.abs(F.try_divide("unwanted", n_branch) - sibling_rate)
    pooled = F.try_divide("fork_unwanted", "fork_labelled")
    std_error = F.sqrt(
        pooled
        * (1 - pooled)
        * (F.try_divide(F.lit(1), n_branch) + F.try_divide(F.lit(1), n_rest))
    )
    is_significant = difference >= F.greatest(
        settings.min_z_score * std_error, F.lit(settings.min_difference)
    )
    only_child = (F.col("fork_rows") == 1) & (F.col("pages") >= settings.min_support)
    is_split = ((n_branch >= settings.min_support) & is_significant).eqNullSafe(True)
    is_collapsed = (F.col("level") >= settings.max_depth) & (
        F.col("fork_labelled") < settings.min_support
    )
    name = (
        F.when(is_collapsed, ANY_DEPTH)
        .when(only_child | is_split, F.col("segment"))
        .otherwise(WILDCARD)
    )
    return branches.select(
        *branch_keys,
        name.alias("name"),
        is_split.alias("apart"),
        is_collapsed.alias("folded"),
    )


def _with_purity(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    def smooth(prefix: str, prior: Column | float) -> Column:
        unwanted = F.col(f"{prefix}unwanted")
        labelled = F.col(f"{prefix}labelled")
        return (unwanted + settings.smoothing * prior) / (labelled + settings.smoothing)

    templates = materialize(_aggregate_counts(leaves, ["host", "template"]))
    templates = join_lookup(
        templates, _aggregate_counts(templates, ["host"], "host_"), ["host"]
    )
    purities = templates.select(
        "host",
        "template",
        smooth("", smooth("host_", settings.base_rate)).alias("purity"),
    )
    return join_lookup(
        leaves.select("host", "shape", "template"), purities, ["host", "template"]
    )
