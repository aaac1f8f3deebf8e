"""Ordered validation rules that summaries must pass before they are published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meteospark.functions.limits import (
    SEASONAL_RANGES,
    SeasonalRanges,
    is_plausible,
    is_seasonal_outlier,
)
from meteospark.operators.rules import Rule, any_null, count_violations
from meteospark.plans.profiles import STANDARD, CleaningProfile
from meteospark.plans.summaries import Summaries
from meteospark.schema import MEASURES

SEASONAL_RULE = 8

_MAX_DAYS_IN_MESSAGE = 20
_REQUIRED_MONTHLY_COLUMNS = (
    "avg_temperature_c",
    "avg_humidity",
    "avg_visibility_km",
    "avg_pressure_millibars",
)


class ValidationError(ValueError):
    """Raised when the summaries violate a rule that blocks publishing."""

    def __init__(self, rule: Rule, violations: int, detail: str = ""):
        super().__init__(
            f"Rule {rule.number} ({rule.description}) is broken by {violations} row(s){detail}"
        )
        self.rule_no = rule.number
        self.violations = violations


def build_daily_rules(ranges: SeasonalRanges = SEASONAL_RANGES) -> list[Rule]:
    return [
        Rule(
            1,
            "no daily mean is missing",
            any_null([f"avg_{measure}" for measure in MEASURES]),
        ),
        Rule(
            3,
            "daily temperature is within -50 to 50",
            ~is_plausible("avg_temperature_c"),
        ),
        Rule(5, "daily humidity is within 0 to 1", ~is_plausible("avg_humidity")),
        Rule(7, "daily wind is not negative", ~is_plausible("avg_wind_speed_kmh")),
        build_seasonal_rule(ranges),
    ]


def build_monthly_rules() -> list[Rule]:
    return [
        Rule(
            2, "no needed monthly mean is missing", any_null(_REQUIRED_MONTHLY_COLUMNS)
        ),
        Rule(
            4,
            "monthly temperature is within -50 to 50",
            ~is_plausible("avg_temperature_c"),
        ),
        Rule(6, "monthly humidity is within 0 to 1", ~is_plausible("avg_humidity")),
    ]


def build_seasonal_rule(ranges: SeasonalRanges = SEASONAL_RANGES) -> Rule:
    is_outlier = is_seasonal_outlier(
        "avg_temperature_c", "month(formatted_date)", ranges
    )
    return Rule(SEASONAL_RULE, "daily temperature suits its month", is_outlier)


def find_seasonal_outliers(
    daily: DataFrame, ranges: SeasonalRanges = SEASONAL_RANGES
) -> DataFrame:
    """Return the days whose mean temperature is missing or outside their month's range."""
    return daily.filter(build_seasonal_rule(ranges).broken)


def build_validation_report(
    summaries: Summaries, profile: CleaningProfile = STANDARD, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and rule with its ``violations`` count. ``stops_run`` flags the first fatal failure."""
    daily = count_violations(
        summaries.daily, build_daily_rules(profile.seasonal_ranges), by
    )
    monthly = count_violations(summaries.monthly, build_monthly_rules(), by)
    counts = daily.withColumn("summary", lit("daily")).union(
        monthly.withColumn("summary", lit("monthly"))
    )
    is_fatal = (
        "violations > 0"
        if profile.outliers_fatal
        else f"violations > 0 AND rule_no != {SEASONAL_RULE}"
    )
    group_results = counts.groupBy(*by).agg(
        expr(
            "sort_array(collect_list(struct(rule_no, summary, violations))) AS eight_rules"
        ),
        expr(f"min(rule_no) FILTER (WHERE {is_fatal}) AS failed_rule"),
    )
    rule_results = group_results.selectExpr(*by, "inline(eight_rules)", "failed_rule")
    return rule_results.selectExpr(
        *by, "rule_no", "summary", "violations", "rule_no <=> failed_rule AS stops_run"
    )


def enforce_rules(
    summaries: Summaries, profile: CleaningProfile = STANDARD
) -> dict[int, int]:
    """Return violation counts by rule, or raise ``ValidationError`` for the lowest-numbered fatal rule violated."""
    results = build_validation_report(summaries, profile).collect()
    for result in results:
        if result.stops_run:
            rules = {
                rule.number: rule
                for rule in build_daily_rules(profile.seasonal_ranges)
                + build_monthly_rules()
            }
            detail = (
                _format_earliest_outliers(summaries.daily, profile)
                if result.rule_no == SEASONAL_RULE
                else ""
            )
            raise ValidationError(rules[result.rule_no], result.violations, detail)
    return {result.rule_no: result.violations for result in results}


def _format_earliest_outliers(daily: DataFrame, profile: CleaningProfile) -> str:
    outliers = (
        find_seasonal_outliers(daily, profile.seasonal_ranges)
        .orderBy("formatted_date")
        .take(_MAX_DAYS_IN_MESSAGE)
    )
    return ", the earliest being " + ", ".join(
        f"{day.formatted_date} ({day.avg_temperature_c} °C)" for day in outliers
    )
