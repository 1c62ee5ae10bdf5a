"""SPDX licence expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
)

# Licence families by category. Each family is an SPDX identifier prefix.
LICENSE_FAMILIES = {
    "public-domain": ("0bsd", "cc0", "unlicense"),
    "permissive": ("apache", "bsd", "bsl", "cc-by", "isc", "mit", "zlib"),
    "weak-copyleft": ("cddl", "epl", "lgpl", "mpl"),
    "copyleft": ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    "restricted": ("busl", "cc-by-nc", "cc-by-nd", "proprietary"),
}
STRICTNESS = {
    family: LICENSE_CATEGORIES.index(category)
    for category, families in LICENSE_FAMILIES.items()
    for family in families
}
UNKNOWN_STRICTNESS = LICENSE_CATEGORIES.index("unknown")

# Prefixes of SPDX exceptions that allow other code to link to a copyleft work.
LINKING_EXCEPTIONS = ("classpath-", "gcc-", "llvm-", "universal-foss-")

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
IDENTIFIER_PRECEDENCE = 4
TOKEN_PATTERN = re.compile(r"[()]|[\w.:+-]+")


class Licence(NamedTuple):
    """An evaluated expression; ``precedence`` is that of its outermost operator."""

    text: str
    strictness: int
    families: frozenset[str]
    precedence: int = IDENTIFIER_PRECEDENCE


def evaluate(expression: str) -> Licence:
    """Parse and evaluate an SPDX licence expression.

    OR takes the lower strictness of its operands and AND the higher. WITH downgrades copyleft to
    weak copyleft for a linking exception. Raises ``ValueError`` if the expression is malformed.
    """
    stack: list[Licence] = []
    for token in to_postfix(TOKEN_PATTERN.findall(expression)):
        if token in PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(_apply_operator(left, token, right))
        else:
            stack.append(_parse_identifier(token))
    return stack[0]


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix by shunting yard; operators are binary and left-associative."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        operator = token.upper()
        if expects_operand == (operator in PRECEDENCE or token == ")"):
            raise ValueError(f"{token!r} is out of place")
        expects_operand = operator in PRECEDENCE or token == "("
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise ValueError("a bracket closes that never opened")
            operator_stack.pop()
        elif operator in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[operator]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(operator)
        else:
            output.append(token)
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is unfinished")
    return output + operator_stack[::-1]


def _parse_identifier(identifier: str) -> Licence:
    normalized = identifier.lower().rstrip("+") + "-"
    family = max(
        (prefix for prefix in STRICTNESS if normalized.startswith(f"{prefix}-")),
        key=len,
        default="other",
    )
    return Licence(
        identifier, STRICTNESS.get(family, UNKNOWN_STRICTNESS), frozenset([family])
    )


def _apply_operator(left: Licence, operator: str, right: Licence) -> Licence:
    precedence = PRECEDENCE[operator]
    operand_texts = (
        operand.text if operand.precedence >= precedence else f"({operand.text})"
        for operand in (left, right)
    )
    text = f" {operator} ".join(operand_texts)
    if operator != "WITH":
        strictness = (min if operator == "OR" else max)(
            left.strictness, right.strictness
        )
        return Licence(text, strictness, left.families | right.families, precedence)
    if (
        left.precedence != IDENTIFIER_PRECEDENCE
        or right.precedence != IDENTIFIER_PRECEDENCE
    ):
        raise ValueError("WITH joins one licence and one exception")
    is_downgraded = LICENSE_CATEGORIES[
        left.strictness
    ] == "copyleft" and right.text.lower().startswith(LINKING_EXCEPTIONS)
    return Licence(text, left.strictness - is_downgraded, left.families, precedence)
