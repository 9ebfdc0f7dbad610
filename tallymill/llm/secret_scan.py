"""Secret scanning: high-recall regexes find candidates and a random forest drops false positives.

Features include a candidate's length, character class transitions, dictionary coverage, document
path and surrounding words. The scan uses only native Spark expressions and shuffles only
candidates, never full texts.

A value following `:` or `=` and any number of spaces or tabs is a candidate if it has at least
eight characters, or at any length if the last 64 characters of its key contain a sensitive word. A
string outside an assignment needs 16 token characters, or the format of a private key or JWT.

Null or empty texts have no findings, and a null path is treated as empty. Texts are never
truncated. Rows are scanned independently, so duplicate rows produce duplicate findings and null ids
stay null. An empty table gives an empty result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import as_column
from tallymill.llm.forest import Forest, train_forest
from tallymill.llm.rows import bounded_sample, text_or_empty
from tallymill.plans.scratch import materialize

THRESHOLD = 0.5
MAX_EXAMPLES, TREES, DEPTH = 20_000, 30, 8
CONTEXT_CHARS = 32
# Shorter values are candidates only after a sensitive key.
MIN_LONG_VALUE_CHARS = 8

# Keywords that indicate a credential, and keywords that indicate a non-secret random string.
SENSITIVE_WORDS = (
    "access api auth bearer credential key pass private pwd secret token".split()
)
HARMLESS_WORDS = (
    "checksum commit digest etag hash integrity md5 request sha1 sha256 uuid".split()
)

_TOKEN = r"[A-Za-z0-9+/_-]"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
    r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
)
_WEB_TOKEN = rf"eyJ{_TOKEN}++\.{_TOKEN}++\.{_TOKEN}++"
_VALUE = r"""[^\s"'`,;:=<>()\[\]]"""
_ASSIGNED_VALUE = (
    r"""(?<=[:=])[ \t]*+["']?"""
    rf"(?:{_PRIVATE_KEY}|{_WEB_TOKEN}|(?!//){_VALUE}{{{MIN_LONG_VALUE_CHARS},}}+={{0,2}})"
)
# The match starts at the end of the key, or after `=` if the key was a candidate and consumed it.
_SHORT_VALUE = (
    r"""(?:(?=["'\] \t:=])(?<=[\w-])(?=["'\]]{0,2}[ \t]*+[:=])|(?<==))"""
    rf"(?<=(?i:{'|'.join(SENSITIVE_WORDS)})[\w.-]{{0,64}}=?)"
    rf"""(?:["'\]]{{0,2}}[ \t]*+(?::=|[:=]))?+[ \t]*+["']?"""
    rf"(?!//){_VALUE}{{1,{MIN_LONG_VALUE_CHARS - 1}}}+(?!{_VALUE})={{0,2}}"
)
_LONG_TOKEN = (
    rf"(?={_TOKEN}{{16}})(?={_TOKEN}*?(?:[0-9]|[a-z][A-Z]|AKIA)){_TOKEN}++={{0,2}}"
)
CANDIDATE_PATTERN = (
    rf"{_ASSIGNED_VALUE}|(?<!{_TOKEN})(?=\S{{8}})(?:{_PRIVATE_KEY}|{_WEB_TOKEN}|{_LONG_TOKEN})"
    rf"|{_SHORT_VALUE}"
)
# Delimiters before the value are part of the match, as a lookbehind cannot span unbounded spaces.
_LEADING_DELIMITERS = r"""\A["'\] \t:=]*"""

# Credential prefixes of widely used services.
_ISSUER_PREFIX = (
    r"^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abp]-|[rs]k[-_]|eyJ|-----)"
)
# Path substrings typical of config files, and of files that tend to hold placeholder values.
SETTINGS_PATHS = ["conf", "credential", "deploy", "env", "secret", "setting"]
SAMPLE_PATHS = ["example", "fixture", "lock", "mock", "readme", "sample", "test"]
# Common words in source code and placeholders.
DICTIONARY = (
    SENSITIVE_WORDS
    + (
        "account admin application build change client config data default dummy enter environ example "
        "file from get here image index insert json license list local main name none null number "
        "password path placeholder public read redacted replace report sample service setting string "
        "test text the this todo type user value version with word xxx your"
    ).split()
)


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Return one row per candidate credential.

    Rows have `doc_id`, `path`, `value`, the context `before` and `after` it up to the adjacent
    candidate, and zero-based character offsets `start` (inclusive) and `end` (exclusive). Short
    values do not truncate their neighbours' context. In `before`, runs of three or more spaces or
    tabs collapse to one space.
    """
    matches = F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    doc_path = F.coalesce(as_column(path).cast("string"), F.lit(""))
    texts = docs.select("doc_id", doc_path.alias("path"), text_or_empty().alias("text"))
    # Exploding a single-element array keeps the optimizer from re-evaluating the regex.
    texts = texts.withColumn("values", F.explode(F.array(matches))).filter(
        F.size("values") > 0
    )
    texts = texts.withColumn(
        "gaps", F.explode(F.array(F.split("text", CANDIDATE_PATTERN)))
    ).drop("text")
    candidates = texts.withColumn("row_no", F.monotonically_increasing_id()).select(
        "*", F.posexplode("values").alias("number", "match")
    )

    def get_gap(offset: int) -> Column:
        return F.get("gaps", F.col("number") + offset)

    def get_short_match(offset: int) -> Column:
        match = F.get("values", F.col("number") + offset)
        return F.when(
            F.length(F.regexp_replace(match, _LEADING_DELIMITERS, ""))
            < MIN_LONG_VALUE_CHARS,
            match,
        )

    delimiters = F.regexp_extract("match", _LEADING_DELIMITERS, 0)
    before = F.concat_ws(
        "", F.concat(get_gap(-1), get_short_match(-1)), get_gap(0), delimiters
    )
    after = F.concat_ws("", get_gap(1), F.concat(get_short_match(1), get_gap(2)))
    candidates = candidates.select(
        *("row_no", "number", "doc_id", "path"),
        F.regexp_replace("match", _LEADING_DELIMITERS, "").alias("value"),
        F.right(
            F.regexp_replace(before, r"[ \t]{3,}", " "), F.lit(CONTEXT_CHARS)
        ).alias("before"),
        F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
        (F.length(get_gap(0)) + F.length("match")).alias("advance"),
    )
    end = F.sum("advance").over(Window.partitionBy("row_no").orderBy("number"))
    with_offsets = materialize(candidates, "candidates").withColumn("end", end)
    start = (F.col("end") - F.length("value")).alias("start")
    return with_offsets.select(
        "doc_id", "path", "value", "before", "after", start, "end"
    )


def _build_keyword_regex(words: Sequence[str]) -> str:
    return "(?i)" + "|".join(
        rf"\Q{word}\E" for word in sorted(words, key=len, reverse=True)
    )


def features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Build feature columns from a finding's `value`, `before`, `after` and `path`."""
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    uncovered_chars = F.length(
        F.regexp_replace(value, _build_keyword_regex(dictionary), "")
    )
    return {
        "length": length,
        "digits": match_rate("[0-9]"),
        "symbols": match_rate("[^A-Za-z0-9]"),
        "case_changes": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - uncovered_chars / length,
        "issuer_prefix": value.rlike(_ISSUER_PREFIX),
        "settings_path": path.rlike(_build_keyword_regex(SETTINGS_PATHS)),
        "sample_path": path.rlike(_build_keyword_regex(SAMPLE_PATHS)),
        "assigned": before.rlike(r"""[:=][ \t]*["']?\z"""),
        "sensitive_before": before.rlike(
            _build_keyword_regex(SENSITIVE_WORDS) + r"|://[^\s/:]+:\z"
        ),
        "harmless_before": before.rlike(_build_keyword_regex(HARMLESS_WORDS)),
        "sample_after": after.rlike(
            r"(?i)\A[(\[]|[ #](?:dummy|example|fake|placeholder)"
        ),
    }


def _feature_array() -> Column:
    return F.array(*(feature.cast("double") for feature in features().values()))


def fit(
    findings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = TREES,
    depth: int = DEPTH,
) -> Forest:
    """Train on up to `max_examples` rows of `find_candidates` labelled with a boolean `is_secret`.

    Rows are deduplicated and null labels are ignored. With no training examples, the model rejects
    no candidates.
    """
    labelled = findings.select(
        "value", "before", "after", "path", "is_secret"
    ).distinct()
    labelled = materialize(
        labelled.filter("is_secret IS NOT NULL"), "labelled-findings"
    )
    sample = bounded_sample(labelled, max_examples, *labelled.columns)
    examples = sample.select(
        _feature_array().alias("features"), F.col("is_secret").alias("label")
    )
    return train_forest(examples, n_trees, depth)


def scan(
    docs: DataFrame,
    forest: Forest,
    path: Column | str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows of `find_candidates` with the forest's `score` and `is_secret` prediction."""
    scored = find_candidates(docs, path).withColumn(
        "score", forest.probability(_feature_array())
    )
    return scored.withColumn("is_secret", F.col("score") >= threshold)
