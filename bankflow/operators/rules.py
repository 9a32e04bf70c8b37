"""The data-quality rule set.

Rules are data, not code: each row names an issue code, the feed and fields it
checks, a check kind, the handling action written to the report, and optional
``name=value`` parameters.  The set is small and fixed in size (it does not grow
with the feeds), so it is read to the driver once and turned into Column
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

# Actions that remove a record from the published tables.
EXCLUDING_ACTIONS = ("QUARANTINED", "DEDUPLICATED_KEEP_FIRST")
EXCLUDING_PREFIX = "EXCLUDED"


@dataclass(frozen=True)
class Rule:
    rule_id: str
    issue_code: str
    feed: str
    fields: tuple[str, ...]
    check_kind: str
    action: str
    params: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def excludes(self) -> bool:
        return self.action in EXCLUDING_ACTIONS or self.action.startswith(EXCLUDING_PREFIX)

    def param_list(self, name: str) -> tuple[str, ...] | None:
        value = self.params.get(name)
        return tuple(v for v in value.split("|") if v != "") if value is not None else None


def parse_params(text: str | None) -> dict:
    out: dict[str, str] = {}
    if not text:
        return out
    for part in text.split(";"):
        if "=" in part:
            k, v = part.split("=", 1)
            out[k.strip()] = v.strip()
    return out


@dataclass(frozen=True)
class RuleSet:
    rules: tuple[Rule, ...]

    @classmethod
    def from_frame(cls, df: DataFrame) -> "RuleSet":
        rows = df.collect()
        rules = tuple(
            Rule(
                rule_id=r["rule_id"],
                issue_code=r["issue_code"],
                feed=r["feed"],
                fields=tuple(f.strip() for f in r["field"].split("|") if f.strip()),
                check_kind=r["check_kind"],
                action=r["action"],
                params=parse_params(r["params"]),
            )
            for r in sorted(rows, key=lambda r: r["rule_id"])
        )
        return cls(rules)

    def select(self, feed: str, issue_code: str | None = None, field_name: str | None = None) -> tuple[Rule, ...]:
        return tuple(
            r
            for r in self.rules
            if r.feed == feed
            and (issue_code is None or r.issue_code == issue_code)
            and (field_name is None or field_name in r.fields)
        )

    def first(self, feed: str, issue_code: str, field_name: str | None = None) -> Rule | None:
        found = self.select(feed, issue_code, field_name)
        return found[0] if found else None

    def action(self, feed: str, issue_code: str, field_name: str | None = None) -> str | None:
        rule = self.first(feed, issue_code, field_name)
        return rule.action if rule else None

    def with_actions(self, actions: dict[str, str]) -> "RuleSet":
        """The same rules with other handling actions, given by issue code."""
        return RuleSet(tuple(replace(r, action=actions.get(r.issue_code, r.action)) for r in self.rules))
