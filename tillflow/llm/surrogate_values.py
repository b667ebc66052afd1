"""Column expressions that generate surrogates with the same kind and format as the original.

Each mention is normalised to a *core*, which identifies the entity regardless of formatting: the
digits of a number, a lower-cased email address, or a surname without its suffix. A surrogate is
generated per core and then formatted to match each mention.
"""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.llm.entities import (
    ALPHABETS,
    CAPITALISED,
    IDENTIFIER_PATTERNS,
    GIVEN_NAME_PATTERN,
    GIVEN_NAMES,
    NAME_ENDINGS,
)

# Add a character after this many collisions, as all values of the current length may be in use.
ATTEMPTS_PER_LENGTH = 8

_NUMBER_KINDS = "('card', 'national_id', 'phone')"
_NAME_SUFFIX_PATTERN = rf"(?<=..)(?:{'|'.join(NAME_ENDINGS)})$"


def classify_mention(mention: str) -> Column:
    patterns = {
        **IDENTIFIER_PATTERNS,
        "given_name": GIVEN_NAME_PATTERN,
        "name": CAPITALISED,
    }
    cases = (
        f"WHEN {mention} RLIKE r'^(?:{pattern})$' THEN '{kind}'"
        for kind, pattern in patterns.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 'secret' END")


def normalise_mention(kind: str, mention: str) -> Column:
    """Normalise a mention to its core. Phones keep the last ten digits to ignore country codes."""
    digits = rf"regexp_replace({mention}, r'\D', '')"
    return F.expr(f"""
        CASE WHEN {kind} = 'phone' THEN right({digits}, 10)
             WHEN {kind} IN {_NUMBER_KINDS} THEN {digits}
             WHEN {kind} = 'email' THEN lower({mention})
             WHEN {kind} = 'iban' THEN replace({mention}, ' ', '')
             WHEN {kind} = 'name' THEN regexp_replace({mention}, r'{_NAME_SUFFIX_PATTERN}', '')
             ELSE {mention} END""")


def format_surrogate(kind: str, mention: str, core: str, surrogate: str) -> Column:
    """Apply the mention's separators, country code, casing or suffix to the surrogate."""

    def fill_template(slot_pattern: str) -> str:
        remaining = f"regexp_count(substring({mention}, i + 1), r'{slot_pattern}')"
        replacement = f"substring({surrogate}, length({core}) - {remaining} + 1, 1)"
        char_expr = f"IF(c RLIKE r'{slot_pattern}' AND {remaining} <= length({core}), {replacement}, c)"
        return f"{_map_chars(mention, char_expr)} || substring({surrogate}, length({core}) + 1)"

    cased_char = rf"IF(substring({mention}, i + 1, 1) RLIKE r'\p{{Lu}}', upper(c), c)"
    return F.expr(rf"""
        CASE WHEN {kind} IN {_NUMBER_KINDS} THEN {fill_template(r"\d")}
             WHEN {kind} = 'iban' THEN {fill_template(r"\S")}
             WHEN {kind} = 'email' THEN {_map_chars(surrogate, cased_char)}
             ELSE {surrogate} || substring({mention}, length({core}) + 1) END""")


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def pseudonymise_given_name(key: bytes, name: str) -> Column:
    """Map a given name to another of the same script and gender using a keyed cyclic permutation.

    The mapping is one-to-one, and no name maps to itself.
    """
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        pairs += [f"'{old}', '{new}'" for old, new in zip(cycle, cycle[1:] + cycle[:1])]
    return F.expr(f"map({', '.join(pairs)})[{name}]")


def generate_candidate(kind: str, core: str, digest: str, attempt: int) -> Column:
    """Generate a candidate surrogate for ``core``, using ``digest`` as the random seed.

    Card numbers and IBANs get valid check digits and keep their network or country. Email addresses
    keep their top-level domain, and access keys keep their prefix.
    """
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    padded_core = f"({core} || repeat(right({core}, 1), {extra_length}))"

    def random_int(upper_bound: str) -> str:
        return f"int(pmod(xxhash64({digest}, i), {upper_bound}))"

    def random_char(alphabet: str) -> str:
        return f"substring('{alphabet}', {random_int(str(len(alphabet)))} + 1, 1)"

    same_class_char = " ".join(
        f"WHEN lower(c) RLIKE r'{pattern}' THEN {random_char(alphabet)}"
        for pattern, alphabet in ALPHABETS
    )
    same_class_char = f"CASE {same_class_char} ELSE c END"
    same_class_char = f"IF(c = lower(c), {same_class_char}, upper({same_class_char}))"
    digit = random_char("0123456789")
    hex_digit = (
        f"CASE WHEN c <= '9' THEN {digit} WHEN c <= 'F' THEN {random_char('ABCDEF')}"
    )
    hex_digit += f" ELSE {random_char('abcdef')} END"
    octet_width = "length(octet)" if not extra_length else "0"
    octet = f"""string(CASE {octet_width} WHEN 1 THEN 1 + {random_int("9")} WHEN 2 THEN 10 + {random_int("90")}
                       WHEN 3 THEN 100 + {random_int("IF(i = 0, 124, 155)")} ELSE {random_int("256")} END)"""
    octets = f"split({core} || repeat('.0', {max(extra_length - 2, 0)}), '[.]')"
    padded_email = f"(repeat('x', {extra_length}) || {core})"
    is_tld = f"i >= length({padded_email}) - length(substring_index({core}, '.', -1))"
    sql_by_kind = {
        "email": _map_chars(padded_email, f"IF({is_tld}, c, {same_class_char})"),
        "card": _with_luhn_digit(_map_chars(padded_core, f"IF(i = 0, c, {digit})")),
        "ip": f"array_join(transform({octets}, (octet, i) -> {octet}), '.')",
        "phone": _map_chars(
            padded_core, f"IF(i = 0, {random_char('23456789')}, {digit})"
        ),
        "iban": _with_iban_digits(
            _map_chars(padded_core, f"IF(i < 4, c, {same_class_char})")
        ),
    }
    cases = " ".join(
        f"WHEN {kind} = '{name}' THEN {sql}" for name, sql in sql_by_kind.items()
    )
    return F.expr(
        f"""
        CASE {cases}
             WHEN {kind} = 'secret' AND {core} RLIKE '^[0-9a-fA-F]+$'
             THEN {_map_chars(padded_core, hex_digit)}
             ELSE {_map_chars(padded_core, f"IF({kind} = 'access_key' AND i < 4, c, {same_class_char})")} END"""
    )


def _map_chars(text: str, char_expr: str) -> str:
    """Build SQL that replaces each character ``c``, at index ``i``, with ``char_expr``."""
    return f"array_join(transform(split({text}, ''), (c, i) -> {char_expr}), '')"


def bind_once_sql(value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``it`` in ``body``."""
    return f"transform(array({value}), it -> {body})[0]"


def _with_luhn_digit(number: str) -> str:
    payload = "left(it, length(it) - 1)"
    weighted_digit = "IF(i % 2 = 0, 2 * int(c) % 10 + int(c) div 5, int(c))"
    weighted_digits = (
        f"transform(split(reverse({payload}), ''), (c, i) -> {weighted_digit})"
    )
    total = f"aggregate({weighted_digits}, 0L, (so_far, worth) -> so_far + worth)"
    return bind_once_sql(number, f"{payload} || string(pmod(-{total}, 10))")


def _with_iban_digits(iban: str) -> str:
    rotated = "split(substring(it, 5) || left(it, 2) || '00', '')"
    mod97_step = (
        "(rest, c) -> (rest * IF(c <= '9', 10, 100) + int(conv(c, 36, 10))) % 97"
    )
    check_digits = f"lpad(string(98 - aggregate({rotated}, 0, {mod97_step})), 2, '0')"
    return bind_once_sql(iban, f"left(it, 2) || {check_digits} || substring(it, 5)")
