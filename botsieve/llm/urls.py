"""URL filtering using only built-in Spark functions.

Each rule is indexed by its literal token that occurs in the fewest URLs. A URL's tokens are used to look up candidate
rules, and only those rules' regular expressions are evaluated. The cost therefore scales with the number of candidate
matches, not with URLs times rules. As long as the index is small enough to broadcast, the pages are not shuffled.

A rule is a row of ``RULE_SCHEMA``. It matches its ``host`` and all subdomains when the URL's path starts with its
``path``. In both fields, ``*`` matches any characters and ``^`` matches the boundary of a token, a run of ASCII letters
and digits. For example, the host ``*^casino^*`` matches ``best-casino.example.org`` but not ``casinos.example.org``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.frames import column, pack_row, unpack_row
from botsieve.llm.text import ascii_lower, let, null_to_empty, words
from botsieve.operators.joins import LookupTable

RULE_SCHEMA = "host STRING, path STRING, verdict STRING, priority INT"

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = "[A-Za-z0-9]+"
TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# A token next to a wildcard may be only a substring of the URL's token, so it cannot be used as a lookup key.
LITERAL_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
# Added to every URL's tokens. It is the index key for rules that have no literal token.
CATCH_ALL_TOKEN = ""


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` with its ``priority``, and a ``verdict``.

    Matching rules are ranked by highest priority, then longest rule, then ``block`` before ``allow``, then reverse
    lexicographic order. If none matches, ``rule`` is null and the verdict is ``default``. Rules with a null host or
    verdict are ignored; a null path is treated as empty and a null priority as 0.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path
    from there to the next ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Duplicate rows are
    preserved. Other columns pass through unless an output column has the same name. Either DataFrame may be empty.
    """
    url = null_to_empty(column(url_col))
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    packed = pack_row(pages, host=ascii_lower(host), path=path)
    index = index_rules(rules, packed.select(F.explode(_url_tokens()).alias("token")))
    with_best_match = (
        _probe_by_projection(packed, index)
        if index.is_small
        else _probe_by_join(packed, index)
    )
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("winner.rule"),
        "priority": F.col("winner.priority"),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    return unpack_row(with_best_match, output_columns)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> LookupTable:
    """Index each distinct rule and its ``regex`` by its least frequent literal token in ``url_tokens``."""
    host = ascii_lower(F.col("host"))
    path = null_to_empty(F.col("path"))
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _pattern_to_regex(path, ".*"),
    )
    rule_tokens = rules.dropna(subset=["host", "verdict"]).select(
        F.concat(host, path).alias("rule"),
        regex.alias("regex"),
        "verdict",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        F.explode(
            _tokenize(
                F.concat(host, F.lit("/"), path, F.lit("*")), LITERAL_TOKEN_PATTERN
            )
        ).alias("token"),
    )
    candidate_tokens = LookupTable(rule_tokens.select("token").distinct(), "token")
    token_counts = LookupTable(
        candidate_tokens.join_to(url_tokens.select("token"), "left_semi")
        .groupBy("token")
        .count(),
        "token",
    )
    frequency_order = F.struct(
        F.col("token") == CATCH_ALL_TOKEN, F.coalesce("count", F.lit(0)), "token"
    )
    by_rule = token_counts.join_to(rule_tokens).groupBy(
        "rule", "regex", "verdict", "priority"
    )
    return LookupTable(
        by_rule.agg(F.min_by("token", frequency_order).alias("token")), "token"
    )


def _probe_by_projection(packed: DataFrame, index: LookupTable) -> DataFrame:
    """Add the best matching rule as ``winner``, probing the index as an array of hash buckets in a projection."""

    def get_bucket_id(token: Column) -> Column:
        return F.pmod(F.hash(token), F.lit(index.count + 1))

    entries = index.rows.select(
        get_bucket_id(F.col("token")).alias("id"),
        F.struct("token", "regex", _rule_precedence()).alias("entry"),
    )
    buckets = (
        entries.unionByName(
            packed.sparkSession.range(index.count + 1), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.expr("collect_list(entry) AS entries"))
        .selectExpr("sort_array(collect_list(struct(id, entries))).entries")
    )

    def find_best_match(hash_table: Column) -> Column:
        def find_matches(token: Column) -> Column:
            return F.filter(
                hash_table[get_bucket_id(token)],
                lambda entry: (entry["token"] == token) & _url_matches(entry["regex"]),
            )

        return F.array_max(F.flatten(F.transform(_url_tokens(), find_matches))["rank"])

    # Spark collapses the projections between the two generators, so the buckets are never copied into a row. The
    # generators also block predicate pushdown of downstream filters, which would evaluate the probe twice.
    return (
        packed.selectExpr("row", "inline(array(struct(host, path)))")
        .withColumn("slots", buckets.scalar())
        .select(
            "row", "host", "path", let(F.col("slots"), find_best_match).alias("winner")
        )
        .withColumn("winner", F.explode(F.array("winner")))
    )


def _probe_by_join(packed: DataFrame, index: LookupTable) -> DataFrame:
    """Add the best matching rule as ``winner``, for any index size. Each distinct (host, path) is evaluated once."""
    tokens = (
        packed.select("host", "path")
        .distinct()
        .withColumn("token", F.explode(_url_tokens()))
    )
    matches = index.join_to(tokens, "inner").filter(_url_matches(F.col("regex")))
    return LookupTable(
        matches.groupBy("host", "path").agg(F.max(_rule_precedence()).alias("winner")),
        "host",
        "path",
    ).join_to(packed)


def _rule_precedence() -> Column:
    return F.expr("struct(priority, length(rule) AS length, verdict, rule) AS rank")


def _url_matches(regex: Column) -> Column:
    return F.regexp_like(F.concat("host", "path"), regex)


def _url_tokens() -> Column:
    return _tokenize(F.concat("host", "path"), TOKEN_PATTERN)


def _tokenize(text: Column, pattern: str) -> Column:
    return F.array_union(words(text, pattern), F.array(F.lit(CATCH_ALL_TOKEN)))


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(TOKEN_BOUNDARY_PATTERN)),
        F.lit("*"),
        F.lit(wildcard_regex),
    )
