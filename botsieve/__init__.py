"""Detect bots in web request logs with Spark, in batch or streaming mode."""

from botsieve.rule import DEFAULT_RULE, STRICT_RULE, Rule

__all__ = ["DEFAULT_RULE", "STRICT_RULE", "Rule"]
