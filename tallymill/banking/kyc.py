"""Customer onboarding: email validation, the risk review queue and risk score statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, default
from tallymill.functions.text import matches
from tallymill.operators.aggregates import column_stats
from tallymill.operators.answers import DEFAULT_TOP_RESULT, collect_row
from tallymill.operators.filters import where_all
from tallymill.operators.ordering import top_group, or_default
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_typed

# Schema of the onboarding export, for readers that do not use schema inference.
CUSTOMER_SCHEMA = """
    customer_id string, email string, risk_score int, kyc_status string, city string,
    onboarding_date string
"""
CUSTOMER_TYPES = {"onboarding_date": "date", "risk_score": "int"}
CUSTOMER_STRING_COLUMNS = ("customer_id", "email", "kyc_status", "city")

# Regex for each validation rule; it must match the entire email address.
EMAIL_RULES = {
    "default": r"[^@]+@[^@]+\.[^@]+",
    "loose": r"[^@]+@[^@]+",
    "strict": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
}
# Statuses of customers still awaiting a KYC decision.
OPEN_STATUSES = ("PENDING", "REVIEW")


def load_kyc_data(spark: SparkSession, path: Source) -> DataFrame:
    """Load onboarding records, casting the date and risk score."""
    return read_typed(spark, path, CUSTOMER_TYPES, CUSTOMER_STRING_COLUMNS)


def is_valid_email(email: ColumnOrName, rule: str = "default") -> Column:
    """Check whether an email matches `rule`, either a key of `EMAIL_RULES` or a custom regex."""
    if rule not in EMAIL_RULES and "@" not in rule:
        raise ValueError(
            f"{rule!r} is neither one of {', '.join(EMAIL_RULES)} nor a pattern"
        )
    return default(matches(email, EMAIL_RULES.get(rule, rule)), False)


def _trim_emails(df: DataFrame) -> DataFrame:
    return df.withColumn("email", F.trim("email"))


def add_email_validity_flags(df: DataFrame) -> DataFrame:
    """Trim emails and add a `valid_<rule>` flag per rule to show which rows each would drop."""
    flags = {f"valid_{rule}": is_valid_email("email", rule) for rule in EMAIL_RULES}
    return _trim_emails(df).withColumns(flags)


def remove_invalid_emails(df: DataFrame, rule: str = "default") -> DataFrame:
    """Trim spaces (but not tabs) from emails and keep the rows that pass `rule`."""
    return _trim_emails(df).filter(is_valid_email("email", rule))


def filter_review_customers(df: DataFrame, min_score: int, max_score: int) -> DataFrame:
    """Keep customers with an open KYC status and a risk score in the inclusive range."""
    in_range = F.col("risk_score").between(min_score, max_score)
    return where_all(df, in_range, F.col("kyc_status").isin(*OPEN_STATUSES))


def score_statistics(df: DataFrame) -> DataFrame:
    """Return one row with the min, max and average risk score and the count of scored records."""
    stats_df = column_stats(df, "risk_score")
    return stats_df.toDF("min_score", "max_score", "avg_score", "total_customers")


def get_highest_risk_city(df: DataFrame) -> DataFrame:
    """Return one row with the top non-null city by `avg_score`, or `DEFAULT_TOP_RESULT` if none."""
    scored_df = df.dropna(subset=["city", "risk_score"])
    return or_default(
        top_group(scored_df, "city", avg_score=F.avg("risk_score")), *DEFAULT_TOP_RESULT
    )


def risk_overview(df: DataFrame) -> DataFrame:
    """Return `score_statistics` plus columns for the highest-risk city and its average score."""
    top_city = (
        get_highest_risk_city(df)
        .toDF("top_city", "top_city_avg_score")
        .select(F.struct("*"))
        .scalar()
    )
    stats_df = score_statistics(df)
    return stats_df.withColumn("riskiest", top_city).select(
        *stats_df.columns, "riskiest.*"
    )


def risk_score_statistics(df: DataFrame) -> dict[str, float | None]:
    """Collect `score_statistics` as a dictionary."""
    return score_statistics(df).first().asDict()


def city_highest_average_risk(df: DataFrame) -> tuple[str, float]:
    """Collect `get_highest_risk_city` as a (city, average score) tuple."""
    return collect_row(get_highest_risk_city(df))


def run(
    spark: SparkSession,
    customers: Source,
    *,
    min_score: int = 50,
    max_score: int = 85,
    email_rule: str = "default",
) -> Reports:
    """Validate email addresses, queue customers for risk review and summarize the risk scores."""
    kyc_df = load_kyc_data(spark, customers)
    valid_df = remove_invalid_emails(kyc_df, email_rule)
    return Reports(
        review_queue=lambda: filter_review_customers(valid_df, min_score, max_score),
        valid_customers=lambda: valid_df,
        email_verdicts=lambda: add_email_validity_flags(kyc_df),
        risk_overview=lambda: risk_overview(kyc_df),
    )
