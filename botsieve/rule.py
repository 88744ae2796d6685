"""Bot detection rule configuration."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Rate limit that flags an IP as a bot when it makes too many requests in one window.

    Attributes:
        threshold: Request limit per window.
        window_s: Aggregation window duration, in seconds.
        watermark_s: Watermark delay, in seconds: how long a window accepts late requests after event time passes
            its end.
        ttl_s: How long an IP stays blocked after a detection, in seconds.
        batch_s: Arrival batch duration, in seconds. The streaming detectors evaluate the rule per arrival batch.
        inclusive: Whether a count equal to the threshold violates the rule.
    """

    threshold: int = 20
    window_s: int = 10
    watermark_s: int = 10
    ttl_s: int = 600
    batch_s: int = 10
    inclusive: bool = True

    def __post_init__(self) -> None:
        min_values = {
            "threshold": 1,
            "window_s": 1,
            "watermark_s": 0,
            "ttl_s": 1,
            "batch_s": 1,
        }
        for name, min_value in min_values.items():
            value = getattr(self, name)
            if not isinstance(value, int) or value < min_value:
                raise ValueError(
                    f"{name} must be a whole number of at least {min_value}, not {value!r}"
                )

    @property
    def least_bot_requests(self) -> int:
        """The minimum request count that violates the rule."""
        return self.threshold if self.inclusive else self.threshold + 1

    def broken_by(self, count_expr: str = "requests") -> Column:
        """Return a boolean column that is true where the count, a column name or SQL expression, violates the rule."""
        return F.expr(f"({count_expr}) >= {self.least_bot_requests}")


DEFAULT_RULE = Rule()
STRICT_RULE = Rule(inclusive=False)
