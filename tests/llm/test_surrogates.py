"""All names, numbers and credentials in this module are synthetic test data."""

import hashlib
import hmac
import ipaddress
import random
import re
from itertools import count, product

import pytest

from linelytics.llm import corpus_names, jobs
from linelytics.llm.corpus import read_table
from linelytics.llm.personal_data import (
    ANY_MENTION_PATTERN,
    FEMALE_NAME,
    GIVEN_NAMES,
    MALE_NAME,
    TITLES,
    has_personal_data,
)
from linelytics.llm.surrogate_values import hmac_key_pads, hmac_sha256, surrogate
from linelytics.llm.surrogates import assign_surrogates, replace_personal_data
from linelytics.llm.workspace import Workspace
from tests.llm.samples import collect_by_id, generate_text, table
from tests.support.metrics import executed_plans

SECRET_KEY = b"test key"
PII_FORMAT_CASES = {
    "Jo.Doe42@mail.example.org": (
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d\d@[a-z]{4}\.[a-z]{7}\.org",
    ),
    "иван@пример.рф": ("email", r"[а-я]{4}@[а-я]{6}\.рф"),
    "+1 (988) 555-2485": ("phone", r"\+1 \([2-9]\d\d\) \d{3}-\d{4}"),
    "988.555.2485": ("phone", r"\d{3}\.\d{3}\.\d{4}"),
    "+49 30 1234567": ("phone", r"\+49 \d\d \d{7}"),
    "4041 8949 7460 8795": ("card", r"4\d{3}( \d{4}){3}"),
    "4041894974608795": ("card", r"4\d{15}"),
    "DE00 1234 5678 9012 3456 78": ("iban", r"DE\d\d( \d{4}){4} \d\d"),
    "000-12-3456": ("national_id", r"\d{3}-\d\d-\d{4}"),
    "42.144.3.254": ("ipv4", r"\d\d\.\d{3}\.\d\.\d{3}"),
    "2001:db8::ff00:42": ("ipv6", r"\d{4}:[a-f]{2}\d::[a-f]{2}\d\d:\d\d"),
    "00:1A:2B:3C:4D:5E": ("mac", r"\d\d(:\d[A-F]){5}"),
    "password=b7db7aa4": ("secret", r"password=[0-9a-f]{8}"),
    'api_key = "Made-Up-1': ("secret", r'api_key = "[A-Z][a-z]{3}-[A-Z][a-z]-\d'),
}
TEXTS_WITH_NAMES = [
    "Anna Schmidt met Mr. Okafor. Later Ms. Schmidt wrote: ANNA thanks Okafor.",
    "Peter Schmidt, Mrs. Zuleika Dobson",
    "Ольга Петрова и Иван Петров; Ελένη Παππά",
]
FOLLOW_UP_TEXTS = [
    "Schmidt later denied it.",
    "Dr. Robin Okafor",
    "Mrs. Robin Okafor",
    "Dear Kevin Brown, as Wei Zhang said, Lyndon F. Kennedy knows Maria de Souza.",
]
TEXTS_WITHOUT_PII = [
    "Version 2.0 of 2026-07-15, 1.2.3.4.5, 3.4041894974608795 and 12:30:45.",
    "New York has a token: none.",
    "Paul Street Station is on Main Street.",
    *["Brown bread is brown.", "a brown dog", "brown leaves"],
    *["", None],
]


@pytest.fixture(scope="module")
def replaced(spark):
    """Pseudonymize all sample texts as one corpus and map each original text to its output row."""
    texts = [
        *(f"see {value}, ok" for value in PII_FORMAT_CASES),
        *TEXTS_WITH_NAMES,
        *FOLLOW_UP_TEXTS,
        *TEXTS_WITHOUT_PII,
    ]
    rows_by_id = collect_by_id(
        replace_personal_data(table(spark, enumerate(texts)), SECRET_KEY)
    )
    return {text: rows_by_id[doc_id] for doc_id, text in enumerate(texts)}


def get_surrogate(replaced, value: str) -> str:
    return replaced[f"see {value}, ok"].text.removeprefix("see ").removesuffix(", ok")


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("value", PII_FORMAT_CASES)
def test_surrogate_preserves_format_and_script(replaced, value):
    kind, pattern = PII_FORMAT_CASES[value]

    assert (
        re.fullmatch(pattern, get_surrogate(replaced, value))
        and get_surrogate(replaced, value) != value
    )
    assert [span.kind for span in replaced[f"see {value}, ok"].replaced] == [kind]


def test_surrogates_pass_luhn_iban_and_ipv4_validation(replaced):
    card = [
        int(digit) for digit in reversed(get_surrogate(replaced, "4041894974608795"))
    ]
    iban = get_surrogate(replaced, "DE00 1234 5678 9012 3456 78").replace(" ", "")

    assert (
        sum(card[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[1::2])
    ) % 10 == 0
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(get_surrogate(replaced, "42.144.3.254")).version == 4


def test_entity_gets_same_surrogate_across_formats(replaced):
    assert extract_digits(
        get_surrogate(replaced, "+1 (988) 555-2485")
    ) == "1" + extract_digits(get_surrogate(replaced, "988.555.2485"))
    assert extract_digits(
        get_surrogate(replaced, "4041 8949 7460 8795")
    ) == get_surrogate(replaced, "4041894974608795")


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    first, second, third = (replaced[text].text for text in TEXTS_WITH_NAMES)
    anna, schmidt, okafor, anna_upper = re.fullmatch(
        r"(\w+) (\w+) met Mr. (\w+). Later Ms. \2 wrote: (\w+) thanks \3.", first
    ).groups()
    peter, zuleika = re.fullmatch(rf"(\w+) {schmidt}, Mrs. (\w+) \w+", second).groups()
    olga, ivan, eleni = re.fullmatch(
        r"(\w+) [А-Я][а-я]+а и (\w+) [А-Я][а-я]+[вн]; (\w+) [Α-Ω]\w+[ηυ]", third
    ).groups()

    assert (
        anna_upper == anna.upper()
        and schmidt != okafor
        and zuleika in GIVEN_NAMES[FEMALE_NAME]["Latin"]
    )
    assert (
        anna in GIVEN_NAMES[FEMALE_NAME]["Latin"]
        and peter in GIVEN_NAMES[MALE_NAME]["Latin"]
    )
    assert (
        olga in GIVEN_NAMES[FEMALE_NAME]["Cyrillic"]
        and ivan in GIVEN_NAMES[MALE_NAME]["Cyrillic"]
    )
    assert eleni in GIVEN_NAMES[FEMALE_NAME]["Greek"]
    assert not re.search(
        "Anna|Schmidt|Okafor|Peter|Zuleika|Dobson|Ольга|Петров|Иван|Ελένη|Παππά",
        first + second + third,
    )


def test_name_gets_same_surrogate_across_documents_and_contexts(replaced):
    surname_text, dr_text, mrs_text, letter_text = (
        replaced[text].text for text in FOLLOW_UP_TEXTS
    )

    assert (
        surname_text
        == f"{replaced[TEXTS_WITH_NAMES[0]].text.split()[1]} later denied it."
    )
    assert (
        dr_text.removeprefix("Dr. ") == mrs_text.removeprefix("Mrs. ")
        and "Robin" not in dr_text
    )
    assert re.fullmatch(
        r"Dear \w+ \w+, as \w+ \w+ said, \w+ F\. \w+ knows \w+ de \w+\.", letter_text
    )
    assert not re.search(
        "Kevin|Brown|Wei|Zhang|Lyndon|Kennedy|Maria|Souza", letter_text
    )


def test_unlisted_names_are_learned_from_corpus_and_replaced_one_to_one(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus_names, "BROADCAST_ROWS", 0)
    names = [
        word.title()
        for word in sorted(set(generate_text(1, 900, "bb").split()))
        if len(word) > 4
    ][:120]
    templates = [
        "Ms. {} {} came.",
        "so {} {} said.",
        "written by {} {}",
        "{} Q. {} left.",
    ]
    texts = []
    for i, (given_name, surname, other_given_name) in enumerate(
        zip(names[0::3], names[1::3], names[2::3])
    ):
        texts += [
            templates[i % 4].format(given_name, surname),
            f"ask {surname}!",
            f"see {other_given_name} {surname}",
        ]

    actual = collect_by_id(
        replace_personal_data(table(spark, enumerate(texts)), SECRET_KEY)
    )

    aligned_words = (
        zip(re.split(r"\b", text), re.split(r"\b", actual[n].text), strict=True)
        for n, text in enumerate(texts)
    )
    replacements = {
        (old, new) for pairs in aligned_words for old, new in pairs if old != new
    }
    assert sorted(old for old, _ in replacements) == sorted(names)
    assert len({new for _, new in replacements} - set(names)) == len(names)


def test_detects_names_without_context_by_common_surname_or_people_table(spark):
    name_texts = [
        "Kevin Brown",
        "we met Wei Zhang",
        "ask Zhang",
        "see Tamsin Quill",
        "call Eyck",
        "O'Dowd",
    ]
    clean_texts = [
        "The Walker Museum",
        "Van hire",
        "A Baker is a baker.",
        "the baker",
        "Unlisted Person",
        None,
    ]
    clean_texts += ["Dusty Miller", "a miller", "the miller"]
    people_rows = [
        ("TAMSIN", None),
        ("A.", "van Eyck"),
        (None, "Baker"),
        ("", "O'Dowd"),
        ("", "O'Dowd"),
        (None, None),
    ]
    people = table(spark, people_rows, "given_name string, surname string")

    actual = collect_by_id(
        replace_personal_data(
            table(spark, enumerate(name_texts + clean_texts)), SECRET_KEY, people=people
        )
    )

    texts = [actual[doc_id].text for doc_id in sorted(actual)]
    assert not re.search(
        "Kevin|Brown|Wei |Zhang|Tamsin|Quill|Eyck|Dowd",
        " ".join(texts[: len(name_texts)]),
    )
    assert (
        texts[1].split()[-1] == texts[2].split()[-1]
        and texts[len(name_texts) :] == clean_texts
    )


def test_injected_entities_are_replaced_one_to_one(spark):
    rng = random.Random(1)
    surnames = sorted(
        {word.title() for word in generate_text(2, 60, "bb").split() if len(word) > 4}
    )
    entities = [
        *(("", f"user{i}@example.org") for i in range(20)),
        *(("", f"988-555-{i:04d}") for i in range(20)),
        *(("", f"192.0.2.{i}") for i in range(20)),
        *(("Mr. ", surname) for surname in surnames),
    ]
    mentions_by_doc = [
        [(generate_text(rng.random(), 3), *rng.choice(entities)) for _ in range(n % 6)]
        for n in range(150)
    ]

    def render_text(mentions: list[tuple], replacements: dict[str, str]) -> str:
        return " ".join(
            f"{filler} {title}{replacements.get(value, value)}"
            for filler, title, value in mentions
        )

    actual = collect_by_id(
        replace_personal_data(
            table(
                spark,
                enumerate(render_text(mentions, {}) for mentions in mentions_by_doc),
            ),
            SECRET_KEY,
        )
    )

    aligned_spans = (
        zip(mentions, actual[doc_id].replaced, strict=True)
        for doc_id, mentions in enumerate(mentions_by_doc)
    )
    surrogates = {
        value: span.surrogate for pairs in aligned_spans for (*_, value), span in pairs
    }
    assert [actual[doc_id].text for doc_id in sorted(actual)] == [
        render_text(mentions, surrogates) for mentions in mentions_by_doc
    ]
    assert len({*surrogates, *surrogates.values()}) == 2 * len(surrogates)


def test_collision_resolution_matches_sequential_reference(spark):
    addresses = sorted(
        ".".join(octets) for octets in product("123", *["123456789"] * 3)
    )
    expected, used_values = {}, set(addresses)
    for attempt in count():
        if not (
            pending := [address for address in addresses if address not in expected]
        ):
            break
        seeds = (
            hmac.new(
                hashlib.sha256(SECRET_KEY).digest(),
                f"ipv4 {attempt} {identity}".encode(),
                "sha256",
            )
            for identity in pending
        )
        seeded_df = table(
            spark,
            zip(pending, (seed.hexdigest() for seed in seeds)),
            "identity string, seed string",
        )
        keyed_df = seeded_df.select("*", hmac_key_pads(spark, SECRET_KEY)).selectExpr(
            "*", "'ipv4' AS kind"
        )
        for address, candidate in sorted(
            keyed_df.selectExpr("identity", surrogate(attempt)).collect()
        ):
            if candidate not in used_values:
                expected[address] = candidate
                used_values.add(candidate)

    with Workspace(spark) as workspace:
        entities = workspace.store(
            table(
                spark,
                (("ipv4", identity) for identity in addresses),
                "kind string, identity string",
            )
        )
        assigned = (
            assign_surrogates(entities, SECRET_KEY, workspace)
            .select("identity", "surrogate")
            .collect()
        )

    assert attempt > 2 and dict(assigned) == expected


def test_query_plans_contain_no_key_material_or_python_udfs(spark):
    docs = spark.range(1).selectExpr("'Mr. Lee has jo@example.org' AS text")
    pads = [
        bytes(byte ^ pad for byte in hashlib.sha256(SECRET_KEY).digest()[:8]).hex()
        for pad in (0x36, 0x5C)
    ]

    with executed_plans(spark) as plans:
        replace_personal_data(docs, SECRET_KEY).collect()

    assert any("sha2(" in plan for plan in plans)
    assert not re.search(
        "|".join([*pads, "python|arrow|pandas"]), "".join(plans).lower()
    )


def test_texts_without_pii_are_unchanged_and_span_offsets_match_surrogates(replaced):
    assert [
        (replaced[text].text, replaced[text].replaced) for text in TEXTS_WITHOUT_PII
    ] == [(text, []) for text in TEXTS_WITHOUT_PII]
    assert all(
        row.text.startswith(span.surrogate, span.start)
        for row in replaced.values()
        for span in row.replaced
    )


def test_prefilter_matches_every_mention_format(spark):
    patterns = "|".join(TITLES.values()).split("|")
    titles = {
        re.sub(r"\[(.)(.)]", initial, pattern)
        for pattern in patterns
        for initial in (r"\1", r"\2")
    }
    names = [
        name
        for scripts in GIVEN_NAMES.values()
        for name in " ".join(scripts.values()).split()
    ]
    edge_cases = [
        "token: 'made-up'",
        "ASIA" + "X" * 16,
        "aa:bb:cc:dd:ee:ff",
        "abcd::ef",
        "+33 1 23 45 67 89",
        "1.2.3.4",
    ]
    mentions = [
        *PII_FORMAT_CASES,
        *edge_cases,
        *(f"{prefix} Lee" for prefix in (*titles, *names)),
    ]
    docs = table(
        spark, enumerate(f"we see {mention} and so on" for mention in mentions)
    )

    assert docs.where(~docs["text"].rlike(ANY_MENTION_PATTERN)).collect() == []
    assert docs.where(f"NOT {has_personal_data('text')}").collect() == []


def test_surrogates_are_determined_by_secret_key(spark, replaced):
    docs = table(spark, [(1, "4041894974608795")])
    digest = (
        spark.range(1)
        .select(hmac_key_pads(spark, SECRET_KEY))
        .selectExpr(hmac_sha256("'é'"))
        .first()[0]
    )

    assert replace_personal_data(docs, SECRET_KEY).first().text == get_surrogate(
        replaced, "4041894974608795"
    )
    assert replace_personal_data(docs, b"another").first().text != get_surrogate(
        replaced, "4041894974608795"
    )
    assert (
        digest
        == hmac.new(
            hashlib.sha256(SECRET_KEY).digest(), "é".encode(), "sha256"
        ).hexdigest()
    )


def test_surrogates_stay_unique_in_small_value_space(spark):
    addresses = [
        f"{a}.{b}.{c}.{d}"
        for a in range(1, 5)
        for b in range(1, 10)
        for c in range(1, 10)
        for d in range(1, 10)
    ]
    names = GIVEN_NAMES[FEMALE_NAME]["Latin"].split()
    texts = [" ".join(addresses), ", ".join(f"{name} Lee" for name in names)]
    actual = collect_by_id(
        replace_personal_data(table(spark, enumerate(texts)), SECRET_KEY)
    )
    new_addresses = actual[0].text.split()
    new_names = [full_name.split()[0] for full_name in actual[1].text.split(", ")]

    assert len(set(map(ipaddress.ip_address, new_addresses + addresses))) == 2 * len(
        addresses
    )
    assert len(set(new_names + names)) == 2 * len(names)


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    long_text = generate_text(1, 200_000) + " " + "x" * 100_000
    rows = [
        (None, "a@b.org", "old", 1, 2),
        (None, "a@b.org", "old", 1, 2),
        (2, f"{long_text} A@B.org", None, None, 3),
    ]
    docs = table(
        spark,
        rows,
        "doc_id bigint, text string, replaced string, row int, `row.no` int",
    )
    result = replace_personal_data(docs, report=None)
    first_row, duplicate_row, long_row = sorted(
        map(tuple, result.collect()), key=lambda row: len(row[1])
    )

    assert result.columns == docs.columns
    assert (
        first_row == duplicate_row == (None, first_row[1], "old", 1, 2)
        and first_row[1] != "a@b.org"
    )
    assert long_row == (2, f"{long_text} {first_row[1][:3].upper()}.org", None, None, 3)
    assert replace_personal_data(docs.limit(0)).collect() == []


def test_job_replaces_all_pii_and_leaves_other_documents_unchanged(spark, plant_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    before = collect_by_id(read_table(spark, plant_dir, "documents"))
    after = collect_by_id(jobs.personal_data_surrogates(spark, plant_dir))
    originals, surrogates = (
        {value for row in rows.values() for value in pii_pattern.findall(row.text)}
        for rows in (before, after)
    )

    assert len(originals) == len(surrogates) > 20 and not originals & surrogates
    assert all(
        after[doc_id].text == row.text
        for doc_id, row in before.items()
        if not re.search(r"\d|AKIA", row.text)
    )
