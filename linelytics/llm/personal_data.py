"""Spark SQL expressions for detecting personal data (PII) in text.

Numbers, addresses and secrets are matched by format. Capitalised words in Latin, Cyrillic or Greek
script are treated as a person's name if they follow a title, a common given name or an introductory
phrase, include a middle initial, or precede a speech verb. Each part of that name is then matched
throughout the same text, and `corpus_names` propagates it to other texts.
"""

from dataclasses import dataclass

from linelytics.functions.sql import literal, is_in

FEMALE_NAME, MALE_NAME, GIVEN_NAME, SURNAME = NAME_KINDS = (
    "female_name",
    "male_name",
    "given_name",
    "surname",
)
LIKELY_SURNAME = "likely_surname"

# Common given names by gender and script.
GIVEN_NAMES = {
    FEMALE_NAME: {
        "Latin": "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Maria María Marie Mary Monika Nathalie "
        "Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula",
        "Cyrillic": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        "Greek": "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    },
    MALE_NAME: {
        "Latin": "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David François Hans Jacques James "
        "Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul "
        "Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang",
        "Cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        "Greek": "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    },
}
# The most common surnames in several widely spoken languages, in alphabetical order.
COMMON_SURNAMES = (
    "Ahmed Ali Anderson Becker Bernard Brown Chen Choi Clark Cohen Davis Dubois Durand Evans Fernández Ferreira "
    "Fischer Garcia García Gonzalez González Gupta Harris Hassan Hernandez Hernández Hoffmann Huang Hussain Ivanov "
    "Ivanova Jackson Johnson Jones Khan Kim Kowalski Kumar Lee Lewis Li Liu Lopez López Martin Martinez Martínez "
    "Meyer Miller Moore Moreau Murphy Müller Nguyen Novak Nowak Oliveira Patel Pereira Perez Pérez Robinson "
    "Rodriguez Rodríguez Rossi Sanchez Sánchez Santos Sato Schmidt Schneider Sharma Silva Singh Smith Suzuki "
    "Takahashi Tanaka Taylor Thompson Tran Wagner Walker Wang Weber Williams Wilson Wright Wu Yang Yılmaz Zhang "
    "Zhao Zhou Παπαδόπουλος Παπαδοπούλου Иванов Иванова Кузнецов Кузнецова Смирнов Смирнова"
)
# Honorifics, keyed by the kind of given name that follows them.
TITLES = {
    FEMALE_NAME: "Mrs|Ms|Miss|Frau|Mme|Madame|Mlle|Sra|Srta|Señora|[Гг]-жа|[Гг]оспожа|[Κκ]υρία",
    MALE_NAME: "Mr|Herr|Herrn|Monsieur|Sr|Señor|[Гг]-н|[Гг]осподин|[Κκ]ύριος",
    GIVEN_NAME: "Dr|Prof",
}

# Context words that appear inside, before or after a full name, or that indicate a place name.
NAME_PARTICLES = "al|bin|da|de|del|den|der|di|dos|du|la|le|van|von"
NAME_INTRO_PHRASES = "[Dd]ear|[Nn]ame is|[Nn]amed|[Ss]igned by|[Ww]ritten by|[Aa]ccording to|Regards,|Sincerely,"
SPEECH_VERBS = (
    "asked|replied|said|says|signed|told|wrote|sagte|schrieb|a dit|dijo|escribió"
)
PLACE_WORDS = "Airport|Avenue|Bridge|Church|College|Hospital|Museum|Road|School|Square|Station|Street|University"

# Surrogates replace only letters and digits; all other characters are formatting.
ALPHANUMERIC_CHAR = r"[\p{L}\p{N}]"
# SQL expressions over `value` that give the key used to match mentions of the same entity.
EXACT, ANY_CASE = "value", "lower(value)"
NORMALIZED_VALUE_EXPR = (
    f"lower(regexp_replace(value, {literal(ALPHANUMERIC_CHAR.replace('[', '[^'))}, ''))"
)

# No mention starts with two lower-case words, so most positions are skipped without trying any pattern.
_START_BOUNDARY = r"(?<![\p{LC}\d_])(?!\p{Ll}++ \p{Ll})"
_END_BOUNDARY = r"(?![\p{LC}\d_])"
_NUMBER_END_BOUNDARY = r"(?![.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}"
_CAPITALISED_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?+"
NAME_PART = f"(?!(?:{PLACE_WORDS}|Dear|{'|'.join(TITLES.values())}){_END_BOUNDARY}){_CAPITALISED_WORD}"
# Separator between two name parts: a space, then optional initials and particles.
NAME_SEPARATOR = rf" (?:\p{{Lu}}\. ){{0,2}}(?:(?:{NAME_PARTICLES}) ){{0,2}}"


@dataclass(frozen=True)
class EntityPattern:
    """One format of an entity kind: a non-sensitive prefix (`lead`) that is preserved, followed by the `value`."""

    kind: str
    lead: str
    value: str
    identity: str


# Order matters: the first matching pattern is used.
ENTITY_PATTERNS = (
    EntityPattern(
        "secret",
        r"""(?i:(?:[a-z]{1,20}+_){0,3}(?:password|passwd|secret|token|api[_-]?key))["']? ?(?:= ?["']?|: ?["'])""",
        r"""[^\s"'&,;<>]{5,}[^\s"'&,;<>.)]""",
        EXACT,
    ),
    EntityPattern("secret", "AKIA|ASIA", r"[A-Z\d]{16}", EXACT),
    EntityPattern(
        "email",
        "",
        r"[\p{LC}\d_][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
        ANY_CASE,
    ),
    EntityPattern(
        "iban",
        "",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        NORMALIZED_VALUE_EXPR,
    ),
    EntityPattern(
        "card",
        "",
        r"(?<!\d\.)\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})",
        NORMALIZED_VALUE_EXPR,
    ),
    EntityPattern(
        "national_id",
        "",
        r"\d{3}-\d\d-\d{4}" + _NUMBER_END_BOUNDARY,
        NORMALIZED_VALUE_EXPR,
    ),
    EntityPattern("ipv4", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", EXACT),
    EntityPattern(
        "phone",
        r"(?:\+?1[ .-]?)?",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}" + _NUMBER_END_BOUNDARY,
        NORMALIZED_VALUE_EXPR,
    ),
    EntityPattern(
        "phone",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        r"\(?\d{1,4}\)?(?:[ .-]?\d){6,9}" + _NUMBER_END_BOUNDARY,
        NORMALIZED_VALUE_EXPR,
    ),
    EntityPattern(
        "mac", "", f"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!:{_HEX})", NORMALIZED_VALUE_EXPR
    ),
    EntityPattern(
        "ipv6",
        "",
        f"{_HEX}{{4}}(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})",
        ANY_CASE,
    ),
)
# Patterns found in every mention of a kind. These and person names must start with one of `_PREFILTER_FIRST_CHARS`.
PREFILTER_PATTERNS = {
    "secret": r"""=|: ?["']|AKIA|ASIA""",
    "email": "@",
    "iban": r"\d{4}",
    "card": r"\d{4}",
    "national_id": r"\d{4}",
    "ipv4": r"\d\.\d{1,3}\.\d",
    "phone": r"\d{4}|\+\d",
    "mac": f":{_HEX}",
    "ipv6": f":{_HEX}",
}
_PREFILTER_FIRST_CHARS = r"[\p{Lu}\d+:=@гκ]"


def _get_given_names(kind: str) -> list[str]:
    return " ".join(GIVEN_NAMES[kind].values()).split()


_TITLE_PREFIX = rf"(?:(?:{'|'.join(TITLES.values())})\.? ){{1,3}}"
_NEXT_NAME_PART = f"(?:{NAME_SEPARATOR}{NAME_PART})"
_KNOWN_GIVEN_NAME = (
    f"(?:{'|'.join(_get_given_names(FEMALE_NAME) + _get_given_names(MALE_NAME))})"
)
_UNTITLED_NAME_PATTERNS = (
    f"{_KNOWN_GIVEN_NAME}{_NEXT_NAME_PART}{{1,2}}",
    f"(?<=(?:{NAME_INTRO_PHRASES}) ){NAME_PART}{_NEXT_NAME_PART}{{1,2}}",
    rf"{NAME_PART}(?= \p{{Lu}}\. ){_NEXT_NAME_PART}",
    f"{NAME_PART}(?! {_KNOWN_GIVEN_NAME} ){_NEXT_NAME_PART}(?= (?:{SPEECH_VERBS}){_END_BOUNDARY})",
)
# Consecutive capitalised words are rare, so check for them first to fail fast.
_TWO_CAPITALISED_LOOKAHEAD = rf"(?={_CAPITALISED_WORD}{NAME_SEPARATOR}\p{{Lu}})"
_PERSON_PATTERN = f"(?:{_TITLE_PREFIX}{NAME_PART}{_NEXT_NAME_PART}{{0,2}}|{_TWO_CAPITALISED_LOOKAHEAD}(?:{'|'.join(_UNTITLED_NAME_PATTERNS)}))"
# A capitalised word followed by a common surname. Group 1 captures the surname.
_COMMON_SURNAME_PATTERN = f"{_TWO_CAPITALISED_LOOKAHEAD}{NAME_PART}{NAME_SEPARATOR}({'|'.join(COMMON_SURNAMES.split())}){_END_BOUNDARY}(?! (?:{PLACE_WORDS}))"
# Two adjacent candidate name parts, captured in group 1. Pairs may overlap.
NAME_PAIR_PATTERN = rf"(?=\p{{Lu}}){_START_BOUNDARY}{_TWO_CAPITALISED_LOOKAHEAD}(?=({NAME_PART}{_NEXT_NAME_PART}){_END_BOUNDARY})."
_ANY_ENTITY_PATTERN = "|".join(
    f"(?:{pattern.lead}){pattern.value}" for pattern in ENTITY_PATTERNS
)
ANY_MENTION_PATTERN = (
    f"{_START_BOUNDARY}(?:{_ANY_ENTITY_PATTERN}|{_PERSON_PATTERN}){_END_BOUNDARY}"
)
# Match the first character, then step back with a lookbehind, so all other characters cost only one check.
_ANY_PREFILTER_PATTERN = f"{_PREFILTER_FIRST_CHARS}(?<=(?={'|'.join(dict.fromkeys(PREFILTER_PATTERNS[pattern.kind] for pattern in ENTITY_PATTERNS))}|{_PERSON_PATTERN}).)"


def has_personal_data(text: str) -> str:
    """Return a predicate for texts with a mention. The slower full regex runs only on texts that pass the prefilter."""
    conditions = (
        f"regexp_like({text}, {literal(pattern)})"
        for pattern in (_ANY_PREFILTER_PATTERN, ANY_MENTION_PATTERN)
    )
    return f"coalesce({' AND '.join(conditions)}, false)"


def may_contain_name(text: str) -> str:
    """Return a cheap prefilter that is true whenever `extract_name_parts` or `extract_likely_surnames` finds a match."""
    return f"regexp_like({text}, {literal(f'{_PREFILTER_FIRST_CHARS}(?<=(?={_PERSON_PATTERN}|{_COMMON_SURNAME_PATTERN}).)')})"


def extract_likely_surnames(text: str) -> str:
    """Extract `spelling_variants` of common surnames after a capitalised word. One text alone cannot confirm they are names."""
    surnames = f"array_distinct(regexp_extract_all({text}, {literal(_START_BOUNDARY + _COMMON_SURNAME_PATTERN)}, 1))"
    return f"flatten(transform({surnames}, part -> {spelling_variants('part', literal(LIKELY_SURNAME))}))"


def extract_name_parts(text: str) -> str:
    """Extract an array of `spelling_variants` for every part of each person's name, excluding initials and particles."""
    person_names = f"array_distinct(regexp_extract_all({text}, {literal(_START_BOUNDARY + _PERSON_PATTERN + _END_BOUNDARY)}, 0))"
    title_cases = " ".join(
        f"WHEN person RLIKE {literal(f'^(?:{titles})[. ]')} THEN '{kind}'"
        for kind, titles in TITLES.items()
    )
    given_name_kind = f"coalesce({_infer_gender('parts[0]')}, CASE {title_cases} ELSE '{GIVEN_NAME}' END)"
    kind = f"coalesce({_infer_gender('part')}, IF(place = size(parts) - 1, '{SURNAME}', {given_name_kind}))"
    parts = f"split(regexp_replace(person, {literal('^' + _TITLE_PREFIX)}, ''), {literal(NAME_SEPARATOR)})"
    person_variants = let_expr(
        parts,
        "parts",
        f"flatten(transform(parts, (part, place) -> {spelling_variants('part', kind)}))",
    )
    return f"flatten(transform({person_names}, person -> {person_variants}))"


def spelling_variants(part: str, kind: str) -> str:
    """Return an array of `(spelling, identity, kind)` for a name part, in its original case and in upper case."""
    variant_struct = f"struct(spelling, lower({part}) AS identity, {kind} AS kind)"
    return f"transform(array({part}, upper({part})), spelling -> {variant_struct})"


def build_mention_pattern(names: str) -> str:
    """Build the regex that matches all mentions in a text, given its `names` from `extract_name_parts`."""
    longest_first = f"sort_array(array_distinct({names}.spelling), false)"
    return f"concat_ws('|', {literal(f'{_START_BOUNDARY}(?:{_ANY_ENTITY_PATTERN}')}, {longest_first}) || {literal(')' + _END_BOUNDARY)}"


def parse_mention(mention: str, names: str) -> str:
    """Parse one match of `build_mention_pattern` into a `(kind, lead, value, identity)` struct.

    A name part takes its kind from the first detected name that contains it.
    """
    cases = []
    for pattern in ENTITY_PATTERNS:
        anchored_regex = literal(rf"\A({pattern.lead})({pattern.value})\z")
        lead = f"regexp_extract({mention}, {anchored_regex}, 1)"
        entity_struct = f"struct('{pattern.kind}' AS kind, {lead} AS lead, value AS value, {pattern.identity} AS identity)"
        cases.append(
            f"WHEN {mention} RLIKE {anchored_regex} THEN {let_expr(f'regexp_extract({mention}, {anchored_regex}, 2)', 'value', entity_struct)}"
        )
    first_match = (
        f"element_at({names}, CAST(array_position({names}.spelling, {mention}) AS int))"
    )
    name_struct = f"struct(name.kind AS kind, '' AS lead, {mention} AS value, name.identity AS identity)"
    return (
        f"CASE {' '.join(cases)} ELSE {let_expr(first_match, 'name', name_struct)} END"
    )


def let_expr(value: str, name: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _infer_gender(name: str) -> str:
    cases = (
        f"WHEN {is_in(name, _get_given_names(kind))} THEN '{kind}'"
        for kind in GIVEN_NAMES
    )
    return f"CASE {' '.join(cases)} END"
