"""URL filtering by association rules, with hand-written site rules taking precedence.

FP-growth mines frequent itemsets of URL tokens from the blocked examples. Each itemset is then
counted across all examples and becomes a rule if it meets the confidence threshold and no simpler
rule is at least as confident. Rules are matched through an inverted index from token to rule.

FP-growth enumerates every subset of a basket, so baskets are truncated to each URL's most
predictive tokens. Itemsets containing an excluded token are expanded from it, so no rule is lost.

A null URL, or one without `://`, has an empty host and path and no tokens, and is allowed. URLs are
matched in full regardless of length. Examples with a null label are ignored and duplicates are each
counted; without blocked examples, no rules are mined. Every page row gets a verdict, even if its ID
is null or duplicated, and empty input produces empty output.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import make_struct
from tallymill.functions.text import ascii_lower
from tallymill.operators.aggregates import summarize
from tallymill.operators.joins import join, semi_join
from tallymill.plans.scratch import materialize

MIN_SUPPORT = 0.01
MIN_EXAMPLES = 2
MIN_CONFIDENCE = 0.9
MAX_RULE_TOKENS = 6
# Maximum tokens per URL passed to FP-growth. Affects performance only, not the mined rules.
BASKET_TOKENS = 8

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """An `allow` or `block` rule for paths starting with `path` on a host and its subdomains."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, site: str) -> "SiteRule":
        """Parse a rule from a site in `host[/path]` format."""
        host, slash, rest = site.partition("/")
        return cls(verdict, host.lower(), slash + rest)


def _extract_url_part(url: Column | str, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, number), F.lit(""))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and `/`, `?`, `#` or the end."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and `?`, `#` or the end."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract distinct alphabetic tokens, prefixed with their URL component, e.g. `host:casino`."""

    def tokenize_component(component: str, number: int) -> Column:
        words = F.regexp_extract_all(
            ascii_lower(_extract_url_part(url, number)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    tokens = F.concat(
        tokenize_component("host", 1),
        tokenize_component("path", 2),
        tokenize_component("query", 3),
    )
    return F.sort_array(F.array_distinct(tokens))


def _match_rules(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row of `df` to every `rule` whose tokens are a subset of the row's `tokens`.

    Each rule is indexed once, under its rarest `token`, to limit join fan-out on common tokens.
    """
    entries = index.select(
        "token", F.struct(*index.drop("token").columns).alias("rule")
    )
    candidates = join(df.withColumn("token", F.explode("tokens")), entries, "token")
    return candidates.filter(F.size(F.array_except("rule.tokens", "tokens")) == 0)


def _counts() -> dict[str, Column]:
    return {"hits": F.sum("blocked"), "seen": F.sum("urls")}


def _frequent_combinations(
    ranked: DataFrame, least: float, max_tokens: int
) -> DataFrame:
    """Mine frequent itemsets (`tokens`) from each URL's top-ranked `items` with FP-growth."""
    copies = F.explode(F.sequence(F.lit(1), F.col("blocked")))
    baskets = ranked.select(F.slice("items", 1, BASKET_TOKENS).alias("items"), copies)
    baskets = materialize(baskets.select("items"), "baskets")

    # Rescale support: URLs without a frequent token have no basket but count in the denominator.
    min_support = min((least - 1e-6) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    candidates = itemsets.filter(F.size("items") <= max_tokens)
    return materialize(
        candidates.select(F.sort_array("items").alias("tokens")), "combinations"
    )


def _expand_combinations(
    examples: DataFrame, seeds: DataFrame, least: float, max_tokens: int
) -> DataFrame:
    """Return every candidate itemset containing a `token` from `seeds`, with its counts.

    A token is added only if it excludes at least one more allowed example. Otherwise the itemset
    and all its supersets would be at least as confident without it.
    """
    itemsets = level = seeds.select(F.array("token").alias("tokens"), "hits", "seen")
    for _ in range(1, max_tokens):
        if (expandable := level.filter("hits < seen")).isEmpty():
            break
        matches = _match_rules(examples, _index_by_rarest_token(expandable, seeds))
        extensions = matches.withColumn(
            "added", F.explode(F.array_except("tokens", "rule.tokens"))
        )
        next_level = (
            summarize(extensions, ["rule", "added"], **_counts())
            .filter(F.col("hits") >= least)
            .filter("seen - hits < rule.seen - rule.hits")
            .withColumn(
                "tokens", F.sort_array(F.array_append("rule.tokens", F.col("added")))
            )
        )
        level = materialize(
            next_level.select(itemsets.columns).distinct(), "grown-combinations"
        )
        itemsets = itemsets.union(level)
    return itemsets


def _index_by_rarest_token(
    itemsets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Index each distinct itemset by its rarest `token` in `frequent_tokens`."""
    frequencies = frequent_tokens.select(
        "token", F.struct("seen", "token").alias("rarity")
    )
    exploded = itemsets.withColumn("token", F.explode("tokens"))
    exploded = join(exploded, frequencies, "token", unique_right=True)
    return materialize(
        summarize(exploded, itemsets.columns, token=F.min("rarity").token), "index"
    )


def _build_candidate_index(
    examples: DataFrame, least: float, max_tokens: int
) -> DataFrame:
    """Index candidate itemsets with their blocked (`hits`) and total (`seen`) URL counts."""
    exploded = examples.select(
        "example", "blocked", "urls", F.explode("tokens").alias("token")
    )
    frequent_tokens = summarize(exploded, "token", **_counts())
    frequent_tokens = materialize(
        frequent_tokens.filter(F.col("hits") >= least), "frequent-tokens"
    )

    sort_key = F.struct((-F.col("hits") / F.col("seen")).alias("order"), "token")
    blocked = join(
        exploded.filter("blocked > 0"), frequent_tokens, "token", unique_right=True
    )
    sorted_tokens = F.sort_array(F.collect_list(sort_key)).token
    ranked = materialize(
        summarize(blocked, ["example", "blocked"], items=sorted_tokens), "ranked"
    )

    mined_index = _index_by_rarest_token(
        _frequent_combinations(ranked, least, max_tokens), frequent_tokens
    )
    matches = _match_rules(examples, mined_index).select(
        "rule.tokens", "blocked", "urls"
    )
    overflow_items = F.slice("items", BASKET_TOKENS + 1, F.size("items"))
    excluded_tokens = semi_join(
        frequent_tokens,
        ranked.select(F.explode(overflow_items).alias("token")),
        "token",
    )
    expanded = _expand_combinations(
        examples, materialize(excluded_tokens, "left-out-tokens"), least, max_tokens
    )
    itemset_counts = summarize(matches, "tokens", **_counts()).union(expanded)
    return _index_by_rarest_token(
        materialize(itemset_counts, "counted-combinations"), frequent_tokens
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_tokens: int = MAX_RULE_TOKENS,
) -> DataFrame:
    """Mine blocking rules from rows with a `url` and a boolean `blocked` label.

    Each rule has up to `max_tokens` `tokens`, the `token` it is indexed under, its `support` (the
    fraction of blocked examples it matches) and its `confidence` (the fraction of matching
    examples that are blocked).
    """
    labelled = labelled.filter("blocked IS NOT NULL")
    tokenized = labelled.select(
        url_tokens("url").alias("tokens"),
        "blocked",
        F.spark_partition_id().alias("lane"),
    )
    # Aggregate identical token sets within each input partition, which also bounds their counts.
    examples = summarize(
        tokenized, ["tokens", "lane"], blocked=F.count_if("blocked"), urls=F.count("*")
    )
    examples = materialize(
        examples.withColumn("example", F.monotonically_increasing_id()), "urls"
    )
    total_blocked = examples.agg(F.sum("blocked")).first()[0] or 1
    min_count = max(min_support * total_blocked, MIN_EXAMPLES)

    metrics = {
        "support": F.col("hits") / total_blocked,
        "confidence": F.col("hits") / F.col("seen"),
    }
    rules = (
        _build_candidate_index(examples, min_count, max_tokens)
        .withColumns(metrics)
        .drop("hits", "seen")
    )
    rules = materialize(
        rules.filter(F.col("confidence") >= min_confidence), "confident-rules"
    )
    subset_matches = _match_rules(rules, rules).filter("rule.tokens != tokens")
    redundant = subset_matches.filter("rule.confidence >= confidence")
    return materialize(
        rules.join(redundant.select("tokens"), "tokens", "left_anti"), "url-rules"
    )


def _match_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    """Return the longest rule matching `host` and `path`, breaking ties by input order."""
    dotted_host = F.concat(F.lit("."), "host")
    cases = []
    for verdict, host, path in sorted(
        site_rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        cases.append(
            F.when(
                is_match, make_struct(name=F.lit(host + path), verdict=F.lit(verdict))
            )
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


def classify_pages(
    pages: DataFrame, rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return the `host`, `path`, `rule` and `verdict` for each (`page_id`, `url`) row.

    `rule` names the site rule that was applied, if any. Otherwise the page is blocked if a mined
    rule matches. The most confident match is reported as `mined_rule`, with its `confidence`.
    """
    pages = pages.select(F.struct("page_id", "url").alias("page"))
    matches = _match_rules(pages.withColumn("tokens", url_tokens("page.url")), rules)
    best_rule = F.max(F.struct("rule.confidence", "rule.support", "rule.tokens"))
    pages_with_rules = (
        join(
            pages,
            summarize(matches, "page", mined=best_rule),
            "page",
            "left",
            unique_right=True,
        )
        .withColumns({"host": url_host("page.url"), "path": url_path("page.url")})
        .withColumn("site", _match_site_rule(site_rules))
    )
    mined_verdict = F.when(F.isnull("mined"), "allow").otherwise("block")
    return pages_with_rules.select(
        *("page.page_id", "host", "path"),
        F.col("site.name").alias("rule"),
        F.coalesce("site.verdict", mined_verdict).alias("verdict"),
        F.array_join("mined.tokens", " & ").alias("mined_rule"),
        "mined.confidence",
    )
