"""Rule-based reason codes that explain why a payment looks suspicious. Rules reference serving features by name."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.amounts import clamp_to_finite

# Rule thresholds; all comparisons are strict.
HIGH_AMOUNT = 500
USUAL_SPEND_EXCESS = 1.5
FIRST_USUAL_HOUR, LAST_USUAL_HOUR = 5, 22
RISKY_TERMINAL_RATE = 0.05

_RISKY_TERMINAL = f"terminal_fraud_rate > {RISKY_TERMINAL_RATE}D"
_TERMINAL_PERCENT = (
    f"format_number({clamp_to_finite('100 * terminal_fraud_rate')}, '0.0') || '%'"
)


class Rule(NamedTuple):
    """A reason code, with SQL expressions for its condition and for the message shown to analysts."""

    code: str
    condition: str
    sentence: str


RULES = (
    Rule(
        "high_amount",
        f"tx_amount > {HIGH_AMOUNT}",
        f"'The amount is above {HIGH_AMOUNT}.'",
    ),
    Rule(
        "above_usual_spend",
        f"cust_avg_amount > 0 AND amount_deviation > {USUAL_SPEND_EXCESS}D * cust_avg_amount",
        f"'The amount is more than {1 + USUAL_SPEND_EXCESS} times what this customer pays on average.'",
    ),
    Rule(
        "odd_hour",
        f"tx_hour < {FIRST_USUAL_HOUR} OR tx_hour > {LAST_USUAL_HOUR}",
        f"'The payment was made between {LAST_USUAL_HOUR + 1}:00 and {FIRST_USUAL_HOUR:02}:00.'",
    ),
    Rule(
        "risky_terminal",
        _RISKY_TERMINAL,
        f"'Fraud makes up ' || {_TERMINAL_PERCENT} || ' of the payments at this terminal.'",
    ),
    Rule(
        "new_customer",
        "cust_tx_count = 0",
        "'No earlier payments of this customer are on record.'",
    ),
)
NO_RULE_CODE = "no_rule_fired"
NO_RULE_SENTENCE = "None of the rules applies; the score rests on the model alone."
REASON_CODES = (*(rule.code for rule in RULES), NO_RULE_CODE)


def _concat_fired_rules(separator: str, text_exprs: list[str], fallback: str) -> str:
    fired_sql = ", ".join(
        f"IF({rule.condition}, {text_expr}, NULL)"
        for rule, text_expr in zip(RULES, text_exprs)
    )
    return f"coalesce(nullif(concat_ws('{separator}', {fired_sql}), ''), '{fallback}')"


def reason_codes() -> Column:
    """Return the comma-separated codes of all rules that fire, in rule order."""
    return F.expr(
        _concat_fired_rules(",", [f"'{rule.code}'" for rule in RULES], NO_RULE_CODE)
    )


def reason_sentences() -> Column:
    """Return an array with one human-readable message per code in :func:`reason_codes`."""
    return F.expr(
        f"split({_concat_fired_rules('~', [rule.sentence for rule in RULES], NO_RULE_SENTENCE)}, '~')"
    )


def terminal_percent() -> Column:
    """Format a risky terminal's fraud rate as a string such as '33.3%'; return null for other terminals."""
    return F.expr(f"IF({_RISKY_TERMINAL}, {_TERMINAL_PERCENT}, NULL)")
