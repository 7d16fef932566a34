"""URL allowlist and blocklist filtering using a sort-merge range join, with no Python UDFs.

Reversing the host labels turns `blog.example.net` into `net.example.blog.`, so a domain and its subdomains form one
key range, as does a path prefix within a domain. Any two such ranges are either nested or disjoint. A sweep-line pass
over rule boundaries and URLs in key order can therefore track the active rules on a stack and read it at each URL. The
first pass matches each host to the domains that have rules, and the second matches those domains' rules by path. Rules
are a regular DataFrame and are never broadcast, so a single domain may have millions.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    concat,
    explode,
    inline,
    last,
    length,
    lit,
    reverse,
    sequence,
    size,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from ordermill.llm.frames import (
    KEYS_PER_PARTITION,
    count_at_most,
    nest_columns,
    literal_array,
    literal_table,
    coalesce_empty,
    checkpoint_to_scratch,
    checkpoint_with_cleanup,
    unnest_columns,
)
from ordermill.llm.hot_keys import salted_join
from ordermill.llm.urls import ascii_lower, extract_host, extract_path
from ordermill.operators.frames import union_by_name
from ordermill.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

# Neither byte occurs in UTF-8, so every key with a given prefix, salted or not, sorts before that prefix plus `_END`.
_SALT, _END = b"\xfe", b"\xff"

_SAMPLES_PER_SLICE = 4


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for `apply_url_rules` from a small list of (host, path, verdict) tuples."""
    return literal_table(spark, rules, "host string, path string, verdict string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: Column | str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`, using `default` if no rule matches.

    `rules` has host, path and verdict columns. A rule matches its host and all subdomains when its path is a prefix of
    the URL's path. Precedence is longest rule, then longest host, then block over allow. A null rule path is treated as
    empty and matches every path. Rules with no host or verdict are ignored.

    URLs that are null or lack `://` get an empty host and path and match no rule. Duplicate rows are preserved, and
    either input may be empty. Existing columns are preserved unless an added column has the same name.
    """
    parsed_pages = nest_columns(pages, host=extract_host(url), path=extract_path(url))
    url_counts = checkpoint_to_scratch(
        parsed_pages.groupBy("host", "path").count(), "url-places"
    )
    verdicts = checkpoint_with_cleanup(
        pages.sparkSession,
        lambda: _find_best_matching_rules(url_counts.drop("count"), rules),
        "url-verdicts",
    )
    # Force a sort-merge join: verdicts scale with the input but compress so well that Spark would broadcast them.
    joined = salted_join(
        parsed_pages, verdicts.hint("merge"), url_counts, "left"
    ).fillna({"verdict": default})
    return unnest_columns(joined, pages, "host", "path", "rule", "verdict")


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (host, path, rule, verdict) for each distinct (host, path) that matches at least one rule."""
    rules = checkpoint_to_scratch(_normalise_rules(rules), "url-rules")
    domains = rules.select(
        col("domain").alias("key"), col("domain").alias("entry")
    ).distinct()
    domain_matches = _with_prefix_matches(urls, _reverse_host(col("host")), domains)
    candidates = checkpoint_to_scratch(
        domain_matches.select("host", "path", explode("stack").alias("domain")),
        "ruled-places",
    )

    path_key = concat("domain", lit("/"), "path")
    path_matches = _with_prefix_matches(
        candidates, path_key, rules.select(path_key.alias("key"), "entry")
    ).filter(size("stack") > 0)
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max(array_max("stack")).alias("entry")
    )
    return best_matches.select("host", "path", "entry.rule", "entry.verdict")


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by (domain, path), with an `entry` struct that sorts higher for higher precedence."""
    host = ascii_lower("host")
    path = coalesce_empty("path")
    rule_name = concat(host, path)
    entry = struct(
        length(rule_name).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        rule_name.alias("rule"),
    )
    valid_rules = rules.filter(host.rlike(r"\A[^/?#]+\z") & col("verdict").isNotNull())
    return valid_rules.groupBy(
        _reverse_host(host).alias("domain"), path.alias("path")
    ).agg(F.max(entry).alias("entry"))


def _with_prefix_matches(
    probes: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Add `stack`: the `entry` of each `prefixes` row whose unique `key` is a prefix of the probe key, shortest first.

    Keys are range-partitioned into slices that are scanned in parallel, and each interval is replicated to every slice
    it overlaps. Probe keys are salted so that a skewed host is spread across many slices.
    """
    salt = unhex(F.hex(xxhash64(*probes.columns)))
    salted_probes = probes.withColumns(
        {"key": concat(key.cast("binary"), lit(_SALT), salt), "step": lit(0)}
    )
    intervals = prefixes.select("entry", col("key").cast("binary"))
    boundaries = _compute_slice_boundaries(
        salted_probes.select("key").union(intervals.select("key"))
    )

    def get_slice_index(value: Column) -> Column:
        return count_at_most(
            literal_array(boundaries, "binary"), len(boundaries), value
        )

    start = col("key")
    end = concat("key", lit(_END))
    push = struct(start, lit(1).alias("step"))
    pop = struct(end.alias("key"), lit(-1).alias("step"))
    replicated_intervals = intervals.withColumn(
        "slice", explode(sequence(get_slice_index(start), get_slice_index(end)))
    )
    events = replicated_intervals.select("slice", "entry", inline(array(push, pop)))

    running_window = (
        Window.partitionBy("slice")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1

    def get_stack_entry(level: int) -> Column:
        return last(
            when((col("step") == 1) & (col("depth") == level), col("entry")), True
        ).over(running_window)

    return (
        union_by_name(
            [events, salted_probes.withColumn("slice", get_slice_index(col("key")))]
        )
        .withColumn("depth", depth)
        .withColumn(
            "stack",
            F.slice(
                array(*map(get_stack_entry, range(1, max_depth + 1))), 1, col("depth")
            ),
        )
        .filter(col("step") == 0)
        .select(*probes.columns, "stack")
    )


def _compute_slice_boundaries(keys: DataFrame) -> list[str]:
    """Return sorted boundary keys, Base64-encoded, for roughly equal slices. They affect balance, not correctness."""
    target_sample_size = (
        _SAMPLES_PER_SLICE
        * KEYS_PER_PARTITION
        * get_shuffle_partitions(keys.sparkSession)
    )
    sample = keys.sample(
        min(1.0, target_sample_size / max(keys.count(), 1)), seed=0
    ).collect()
    return [
        b64encode(key).decode()
        for key in sorted(bytes(row.key) for row in sample)[::_SAMPLES_PER_SLICE]
    ]
