"""Handle JSON string and number literals that Spark's parser would reject or round.

The parser limits strings to 20 million characters, keys to 50,000 and numbers to 1,000, and it reads a number
with an exponent or more than 38 digits as a double. Such literals are rare. Text that contains them is
tokenized so that they can be replaced before parsing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_STRING = 20_000_000
MAX_KEY = 50_000
MAX_NUMBER = 1000
MAX_DEPTH = 999

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?"
_TOKEN = rf'(?s){_STRING}|{_NUMBER}|[^"0-9-]++|.++'
# Numbers with no exponent and at most this many characters are parsed without precision loss.
_MAX_EXACT_LENGTH = 37
_ROUNDED = rf"[0-9](?:[eE][+-]?[0-9]|[0-9.]{{{_MAX_EXACT_LENGTH}}})"
# Like `_ROUNDED`, but only at the start of a value, to avoid matching "3e4" and the like in hashes and statement ids.
_ROUNDED_VALUE = rf"[:,\[]\s*+-?[0-9](?:[0-9.]{{{_MAX_EXACT_LENGTH}}}|[0-9.]*+[eE])"

# Predicates on the token at index `i` of `tokens`. The parser counts some characters twice, so limits are halved.
_IS_KEY = r"(get(tokens, i + 1) RLIKE r'\A\s*:')"
_IS_NUMBER = rf"token RLIKE r'\A{_NUMBER}\z'"
_IS_OVERSIZED = f"""length(token) > {MAX_NUMBER} AND if({_IS_NUMBER}, {_IS_KEY} IS NOT TRUE,
    length(token) > if({_IS_KEY}, {MAX_KEY}, {MAX_STRING}) DIV 2 AND token RLIKE r'\\A{_STRING}\\z')"""
_IS_ROUNDED = f"{_IS_NUMBER} AND token RLIKE r'{_ROUNDED}'"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _tokenize(text: str) -> str:
    return f"regexp_extract_all({text}, r'{_TOKEN}', 0)"


def _rewrite_tokens(text: str, replacement_sql: str) -> Column:
    """Replace each token of the column `text` with `replacement_sql`, which can reference the text's hash as `seal`."""
    joined = f"array_join(transform(tokens, (token, i) -> {replacement_sql}), '')"
    return F.expr(
        _let("seal", f"xxhash64({text})", _let("tokens", _tokenize(text), joined))
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def may_be_rounded(text: str) -> Column:
    """Check whether parsing the object or array in the column `text` may lose numeric precision."""
    return F.col(text).rlike(_ROUNDED_VALUE)


def insert_placeholders(text: str, for_rounded: bool = False) -> Column:
    """Replace oversized literals, and with `for_rounded` also numbers that would be rounded, with short placeholders.

    Each placeholder wraps the token index in two copies of the text's hash, to avoid colliding with the text itself.
    """
    should_replace = (
        f"({_IS_OVERSIZED}) OR ({_IS_ROUNDED})" if for_rounded else _IS_OVERSIZED
    )
    placeholder = """concat('"', seal, '~', i, '~', seal, '"')"""
    return _rewrite_tokens(text, f"if({should_replace}, {placeholder}, token)")


def restore_literals(serialised: Column, text: str) -> Column:
    """Reverse `insert_placeholders` in the `serialised` JSON, using the original literals from the column `text`."""
    parts = F.split(serialised, F.format_string('"%1$d~|~%1$d"', F.xxhash64(text)))

    def restore_parts(tokens: Column) -> Column:
        return F.transform(
            parts,
            lambda part, i: F.when(i % 2 == 0, part).otherwise(
                F.get(tokens, part.cast("int"))
            ),
        )

    return F.array_join(bind_once(F.expr(_tokenize(text)), restore_parts), "")


def _canonical_number_sql() -> str:
    """Build SQL that canonicalises the number `token`: a plain decimal if short, else an object holding its digits."""
    sign, integer_part, fraction, exponent = (
        f"regexp_extract(token, r'{_NUMBER}', {group})" for group in range(1, 5)
    )
    significand = f"trim(LEADING '0' FROM {integer_part} || {fraction})"
    exponent_value = f"try_cast(coalesce(nullif({exponent}, ''), '0') AS decimal(30))"
    point_position = f"{exponent_value} + length({significand}) - length({fraction})"
    decimal_sql = f"""CASE WHEN point IS NULL OR abs(point) > {_MAX_EXACT_LENGTH} THEN NULL
                     WHEN point <= 0 THEN '0.' || repeat('0', int(-point)) || digits
                     WHEN point >= length(digits) THEN rpad(digits, int(point), '0')
                     ELSE left(digits, int(point)) || '.' || substring(digits, int(point) + 1) END"""
    canonical_sql = f"""CASE WHEN digits = '' THEN '0'
                      WHEN length(plain) <= {_MAX_EXACT_LENGTH} THEN {sign} || plain
                      ELSE concat(r'{{"\\u0000":"', {sign}, digits, 'e', coalesce(string(point), token), '"}}') END"""
    return _let(
        "digits",
        f"trim(TRAILING '0' FROM {significand})",
        _let("point", point_position, _let("plain", decimal_sql, canonical_sql)),
    )


def canonicalise_literals(text: str) -> Column:
    """Rewrite literals in the column `text` so that equal values stay equal and distinct ones distinct when parsed."""
    digest = """concat('"', sha2(token, 256), '"')"""
    return _rewrite_tokens(
        text,
        f"CASE WHEN {_IS_ROUNDED} THEN {_canonical_number_sql()} WHEN {_IS_OVERSIZED} THEN {digest} ELSE token END",
    )


def is_too_deep(text: str) -> Column:
    """Check whether the brackets in the column `text` are balanced but exceed the parser's maximum nesting depth."""
    brackets = (
        rf"""split(regexp_replace({text}, r'{_STRING}|[^"\[\]{{}}]++|"', ''), '')"""
    )
    update_depth_sql = "named_struct('now', depth.now + if(bracket IN ('[', '{'), 1, -1), 'most', greatest(depth.most, depth.now))"
    exceeds_max_depth = f"""aggregate({brackets}, named_struct('now', 0, 'most', 0), (depth, bracket) -> {update_depth_sql},
                          depth -> depth.now = 0 AND depth.most > {MAX_DEPTH})"""
    return F.expr(f"octet_length({text}) > {2 * MAX_DEPTH} AND {exceeds_max_depth}")
