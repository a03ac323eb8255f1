"""Payment codes."""

from __future__ import annotations

from tripyard.functions.quoting import text

# Labels for the payment codes in the trip records, and the fallback for any other code.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_PAYMENT = "EMPTY"

CARD_PAYMENT = 1

# Codes accepted by the data tests. Voided trips have a label but are still flagged.
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5)


def payment_type_description(payment_type: str) -> str:
    """Map an integer payment code to its label, or ``EMPTY`` for null and unmapped codes."""
    cases = " ".join(
        f"WHEN {code} THEN {text(label)}" for code, label in PAYMENT_TYPES.items()
    )
    return f"CASE {payment_type} {cases} ELSE {text(OTHER_PAYMENT)} END"
