"""SQL expressions that generate a realistic surrogate value for an entity from a secret key.

The expressions read an entity's `kind` and `identity`, and a `seed` that `hmac_sha256` derives from
them and the key's `pads`. Attempt 0 stays closest to the original format; retries after a
collision draw from a progressively larger value space.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession

from linelytics.functions.sql import literal, is_in
from linelytics.llm.personal_data import (
    FEMALE_NAME,
    GIVEN_NAME,
    GIVEN_NAMES,
    MALE_NAME,
    NAME_KINDS,
    ALPHANUMERIC_CHAR,
    SURNAME,
    let_expr,
)

# From this attempt on, given names are synthesized and IPv4 octets may change length.
RELAXED_FORMAT_ATTEMPT = 2
# From this attempt on, the format's value space is assumed to be exhausted and surrogates get longer.
EXTENDED_LENGTH_ATTEMPT = 8

FEMALE_SURNAME = "female_surname"


@dataclass(frozen=True)
class Script:
    """A writing system's letters, name suffixes by kind, and regex for feminine surnames."""

    consonants: str
    vowels: str
    endings: dict[str, str]
    feminine: str = "(?!)"


SCRIPTS = {
    "Cyrillic": Script(
        "бвгдзклмнпрст",
        "аеиоу",
        {
            FEMALE_NAME: "лина рина тана",
            MALE_NAME: "дим мир слав",
            GIVEN_NAME: "ня ша",
            SURNAME: "ков лев нин",
            FEMALE_SURNAME: "кова лева нина",
        },
        feminine="[ая]$",
    ),
    "Greek": Script(
        "βγδζκλμνπρτφχ",
        "αειου",
        {
            FEMALE_NAME: "λία νη ρίνα",
            MALE_NAME: "λης νος ρος",
            GIVEN_NAME: "λι νι",
            SURNAME: "δάκης πουλος τίδης",
            FEMALE_SURNAME: "δάκη πούλου τίδου",
        },
        feminine="[^ς]$",
    ),
    "Latin": Script(
        "bcdfghjklmnprstvw",
        "aeiou",
        {
            FEMALE_NAME: "lia na rina tte",
            MALE_NAME: "do nus rick vin",
            GIVEN_NAME: "ley ren sy",
            SURNAME: "ford mann rez son ton",
        },
    ),
}


def hmac_key_pads(spark: SparkSession, key: bytes) -> Column:
    """Return the `pads` column for `hmac_sha256` as a scalar subquery, since literals would leak into plans and logs."""
    key_block = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner_pad, outer_pad = (
        bytes(byte ^ pad for byte in key_block).hex() for pad in (0x36, 0x5C)
    )
    return (
        spark.sql(f"VALUES (array(X'{inner_pad}', X'{outer_pad}'))")
        .scalar()
        .alias("pads")
    )


def hmac_sha256(message: str) -> str:
    """Build SQL for the hex HMAC-SHA256 of a string, keyed with the SHA-256 digest of the secret key."""
    return (
        f"sha2(pads[1] || unhex(sha2(pads[0] || CAST({message} AS binary), 256)), 256)"
    )


def surrogate(attempt: int) -> str:
    """Build SQL for the entity's surrogate, in the same format as its `identity`."""
    extra_length = max(2 * (attempt + 1 - EXTENDED_LENGTH_ATTEMPT), 0)
    extra_digits = f"transform(array_repeat(0, {extra_length}), (_, at) -> string({_seeded_index(10, '-1 - at')}))"
    by_kind = f"""CASE
        WHEN kind = 'email' THEN {_surrogate_email()}
        WHEN kind = 'card' THEN {_surrogate_card_number()}
        WHEN kind = 'iban' THEN {_surrogate_iban()}
        WHEN kind = 'ipv4' THEN {_surrogate_ipv4(attempt)}
        WHEN kind IN ('phone', 'national_id') THEN {_surrogate_issued_number()}
        WHEN identity RLIKE '^[0-9a-f:]+$' THEN {_randomize_chars("identity", letters="abcdef")}
        ELSE {_randomize_chars("identity")} END"""
    return f"IF({is_in('kind', NAME_KINDS)}, {_name(attempt)}, {by_kind} || array_join({extra_digits}, ''))"


def match_mention_format() -> str:
    """Build SQL that applies the casing and punctuation of a mention's `value` to the entity's `surrogate`."""
    char_pattern = literal(ALPHANUMERIC_CHAR)
    old_chars, new_chars = (
        f"regexp_extract_all({column}, {char_pattern}, 0)"
        for column in ("value", "surrogate")
    )
    cased_chars = f"zip_with({old_chars}, {new_chars}, (old, new) -> IF(old <> lower(old), upper(new), new))"
    return f"""CASE
        WHEN {is_in("kind", NAME_KINDS)} THEN IF(value = upper(value), upper(surrogate), initcap(surrogate))
        WHEN value = identity THEN surrogate
        ELSE {interleave(f"split(value, {char_pattern})", cased_chars)} END"""


def interleave(gaps: str, replacements: str) -> str:
    """Build SQL that interleaves two arrays into one string, starting with the first element of `gaps`."""
    return f"array_join(zip_with({gaps}, {replacements}, (gap, fill) -> concat_ws('', gap, fill)), '')"


def _seeded_index(num_choices: int | str, salt: str, seed: str = "seed") -> str:
    return f"CAST(pmod(xxhash64({seed}, {salt}), {num_choices}) AS int)"


def _seeded_choice(options: list[str] | str, salt: str, seed: str = "seed") -> str:
    return f"array({', '.join(map(literal, options))})[{_seeded_index(len(options), salt, seed)}]"


def _randomize_chars(value: str, letters: str | None = None, seed: str = "seed") -> str:
    """Replace each digit with a pseudorandom digit and each letter with one of the same script and case."""
    by_script = _case_by_script(
        "symbol",
        {
            name: _seeded_choice(s.consonants + s.vowels, "at", seed)
            for name, s in SCRIPTS.items()
        },
    )
    letter = let_expr(
        _seeded_choice(letters, "at", seed) if letters else by_script,
        "new",
        "IF(symbol <> lower(symbol), upper(new), new)",
    )
    replacement = f"""CASE
        WHEN symbol RLIKE '[0-9]' THEN string({_seeded_index(10, "at", seed)})
        WHEN symbol RLIKE {literal(ALPHANUMERIC_CHAR)} THEN {letter}
        ELSE symbol END"""
    return (
        f"array_join(transform(split({value}, ''), (symbol, at) -> {replacement}), '')"
    )


def _case_by_script(value: str, script_exprs: dict[str, str]) -> str:
    cases = (
        f"WHEN {value} RLIKE {literal(rf'\p{{Is{name}}}')} THEN {script_exprs[name]}"
        for name in SCRIPTS
        if name != "Latin"
    )
    return f"CASE {' '.join(cases)} ELSE {script_exprs['Latin']} END"


def _name(attempt: int) -> str:
    """Pick a common given name of the same gender and script, or generate syllables with a matching suffix."""
    script_exprs = {}
    for name, script in SCRIPTS.items():
        syllable = f"{_seeded_choice(script.consonants, 'at, 0')} || {_seeded_choice(script.vowels, 'at, 1')}"
        stem = f"array_join(transform(sequence(1, {2 + attempt // 2}), at -> {syllable}), '')"
        by_kind = {
            kind: f"{stem} || {_seeded_choice(endings.split(), '0')}"
            for kind, endings in script.endings.items()
        }
        if attempt < RELAXED_FORMAT_ATTEMPT:
            by_kind |= {
                kind: _seeded_choice(names[name].lower().split(), "0")
                for kind, names in GIVEN_NAMES.items()
            }
        gendered_kind = f"IF(kind = '{SURNAME}' AND identity RLIKE {literal(script.feminine)}, '{FEMALE_SURNAME}', kind)"
        cases = " ".join(
            f"WHEN {literal(kind)} THEN {expr}" for kind, expr in by_kind.items()
        )
        script_exprs[name] = f"CASE {gendered_kind} {cases} END"
    return _case_by_script("identity", script_exprs)


def _surrogate_email() -> str:
    """Generate an email address that keeps the top-level domain. Equal domains map to the same surrogate domain."""
    domain, tld = (
        f"regexp_extract(identity, {literal(r'(@.*)(\.[^.]+)')}, {group})"
        for group in (1, 2)
    )
    new_domain = let_expr(
        hmac_sha256(domain), "domain_seed", _randomize_chars(domain, seed="domain_seed")
    )
    return f"""concat({_randomize_chars("substring_index(identity, '@', 1)")}, {new_domain}, {tld})"""


def _surrogate_issued_number() -> str:
    """Generate a phone or ID number starting with 2-8, since many numbering plans reserve the other digits."""
    return f"string(2 + {_seeded_index(7, literal('first'))}) || {_randomize_chars('substring(identity, 2)')}"


def _surrogate_card_number() -> str:
    """Generate a card number that keeps the leading network digit and has a valid Luhn check digit."""
    payload = f"left(identity, 1) || {_randomize_chars('substring(identity, 2, length(identity) - 2)')}"
    doubled = "translate(digit, '0123456789', '0246813579')"
    luhn_terms = f"transform(split(reverse(body), ''), (digit, at) -> int(IF(at % 2 = 0, {doubled}, digit)))"
    return let_expr(
        payload,
        "body",
        f"body || string(pmod(-aggregate({luhn_terms}, 0, (total, term) -> total + term), 10))",
    )


def _surrogate_iban() -> str:
    """Generate an IBAN that keeps the country code and has valid mod-97 check digits."""
    mod97_step = "(rest, symbol) -> (rest * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97"
    check_digits = f"98 - aggregate(split(account || left(identity, 2) || '00', ''), 0, {mod97_step})"
    return let_expr(
        _randomize_chars("substring(identity, 5)"),
        "account",
        f"left(identity, 2) || lpad(string({check_digits}), 2, '0') || account",
    )


def _surrogate_ipv4(attempt: int) -> str:
    ranges = {1: (1, 9), 2: (10, 99), 3: (100, 223)}
    length_cases = " ".join(
        f"WHEN {n} THEN {low} + {_seeded_index(high - low + 1, 'at')}"
        for n, (low, high) in ranges.items()
    )
    new_octet = (
        f"CASE length(octet) {length_cases} END"
        if attempt < RELAXED_FORMAT_ATTEMPT
        else f"1 + {_seeded_index(223, 'at')}"
    )
    return f"array_join(transform(split(identity, '[.]'), (octet, at) -> string({new_octet})), '.')"
