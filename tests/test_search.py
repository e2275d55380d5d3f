"""Tests for the search index and English full-text search."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from auditlake.functions import english
from auditlake.jobs import derived
from auditlake.operators import search
from auditlake.plans.payloads import search_prose_events
from auditlake.schemas import AUDIT_EVENTS, PROSE_EVENTS, PROSE_SEARCHES, SAVED_SEARCHES
from auditlake.sources.tables import scan_tables
from tests.plain_stemmer import STEP_2, STEP_3, STEP_4, stem
from tests.support import (
    assert_same_rows,
    make_event,
    frame,
    read_table,
    records,
    collect_sorted_rows,
    make_text_df,
    uuid,
)

# Words and their Porter2 stems; the first two dozen are from the algorithm's published sample.
STEMS = """
    consign:consign consigned:consign consignment:consign consistency:consist consistently:consist
    consolation:consol consolatory:consolatori consolidating:consolid consolingly:consol
    conspicuously:conspicu conspiracy:conspiraci conspirators:conspir constable:constabl
    constancy:constanc knackeries:knackeri knaves:knave kneeling:kneel knees:knee knightly:knight
    knitting:knit knives:knive knocker:knocker knell:knell knew:knew
    caresses:caress ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi cry:cri say:say
    luxuriated:luxuri hopping:hop hoping:hope agreed:agre feed:feed aging:age troubled:troubl
    generously:generous generalization:general communication:communic relational:relat
    skies:sky dying:die news:news innings:inning succeed:succeed controlling:control
    encryption:encrypt policies:polici vulnerabilities:vulner compliance:complianc
    yearly:year employer:employ technology:technolog formative:format hopefulness:hope
    sha256:sha256 v2s:v2s prüfungs:prüfung
"""
PATH = "/law/gdpr.html?v=2"


def test_stemmer_produces_known_porter2_stems(spark):
    expected = dict(pair.split(":") for pair in STEMS.split())
    stemmed_df = english.with_stem(
        make_text_df(spark, expected).withColumnRenamed("text", "word")
    )
    assert {row["word"]: row["term"] for row in records(stemmed_df)} == expected


def test_stemmer_matches_reference_on_synthetic_words(spark):
    roots = "a b y ab by ay yy cr hop box fall feed sayy gener commun inn rat analyt geol".split()
    suffixes = ["", "e", "y", "l", "tt", *STEP_2, *STEP_3, *STEP_4]
    endings = [
        "",
        "s",
        "es",
        "ies",
        "sses",
        "us",
        "ed",
        "eed",
        "ied",
        "ing",
        "ingly",
        "ly",
        "ings",
    ]
    words = {"".join(parts) for parts in product(roots, suffixes, endings)}
    stemmed_df = english.with_stem(
        make_text_df(spark, words).withColumnRenamed("text", "word")
    )
    assert dict(stemmed_df.select("word", "term").collect()) == {
        word: stem(word) for word in words
    }
    assert (
        stemmed_df.filter(
            english.stem_prefix("word") != english.stem_prefix("term")
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("The KEY_STORE isn't over", "key store isn"),
        ("well-known x2-ray", "well-known well known x2-ray x2 ray"),
        (
            "mail ann@example.org, see example.org",
            "mail ann@example.org see example.org",
        ),
        ("1.5 -3 8.3.0 /etc/hosts", "1.5 -3 8.3.0 /etc/hosts"),
        ("<b>bold</b> &amp; done.", "bold done"),
        ("<a href=\\\"/x\\\" rel='me' id=7>link</a><br/>", "link"),
        (
            "age <limit, encryption required, size > 5",
            "age limit encryption required size 5",
        ),
        ("age <limit so encrypt when size > 5", "age limit encrypt size 5"),
        (
            '{"x": "risk <high", "y": "encrypt", "z": "2 > 1"}',
            "x risk high y encrypt z 2 1",
        ),
        (
            "https://example.org/law/gdpr.html?v=2",
            f"example.org{PATH} example.org {PATH}",
        ),
        ("http://example.org:8080/a", "example.org:8080/a example.org:8080 /a"),
        ("see https://example.org/ today", "see example.org today"),
    ],
)
def test_english_tokenization(spark, text, expected):
    words_df = english.explode_words(make_text_df(spark, [text]), F.col("text"))
    assert [row["word"] for row in records(words_df)] == expected.split()


def test_english_search_matches_inflections_anywhere_in_a_long_payload(spark):
    payloads = [
        {"summary": "filler " * 20_000 + "Encrypted policies, encrypting"},
        {"summary": "encryption alone"},
        {"policy": "prüfung"},
    ]
    events_df = frame(
        spark, AUDIT_EVENTS, [make_event(n, payload=p) for n, p in enumerate(payloads)]
    )
    queries = ["our encryption policy", "PRÜFUNG", "they were about to", None]
    searches = [{"search_id": n, "search_text": text} for n, text in enumerate(queries)]
    matches_df = search.search_events_in_english(
        frame(spark, SAVED_SEARCHES, searches), events_df
    )
    hits = {
        (row["search_id"], row["event_id"], row["hit_count"])
        for row in records(matches_df)
    }
    assert hits == {(0, uuid(0), 3), (1, uuid(2), 1)}


def test_english_search_matches_brute_force_stemming(spark, data_dir):
    searches_df, events_df = scan_tables(spark, data_dir, SAVED_SEARCHES, AUDIT_EVENTS)

    def collect_terms(df, key_col, text_col):
        stemmed_df = english.with_stem(english.explode_words(df, text_col))
        return dict(stemmed_df.groupBy(key_col).agg(F.collect_list("term")).collect())

    terms_by_event = collect_terms(
        events_df, "event_id", F.to_json(F.parse_json("event_data"))
    )
    expected = [
        {
            "search_id": search_id,
            "event_id": event_id,
            "hit_count": sum(t in query_terms for t in event_terms),
        }
        for search_id, query_terms in collect_terms(
            searches_df, "search_id", F.col("search_text")
        ).items()
        for event_id, event_terms in terms_by_event.items()
        if set(query_terms) <= set(event_terms)
    ]
    matches_df = search.search_events_in_english(searches_df, events_df).select(
        *expected[0]
    )
    assert_same_rows(records(matches_df), expected)


def test_prose_search_matches_words_with_same_stem(spark, sample_dir):
    events = read_table(sample_dir, PROSE_EVENTS)
    hits = records(search_prose_events(spark, sample_dir))
    checked_count = 0
    for query in read_table(sample_dir, PROSE_SEARCHES):
        word = (query["search_text"] or "").lower()
        if (
            query["search_mode"] == "words"
            and word.isalpha()
            and word not in english.STOP_WORDS
        ):
            expected = {
                row["event_id"]
                for row in events
                for token in set(
                    re.findall(rf"(?<= ){word[:2]}[a-z]*(?= )", row["event_data"])
                )
                if stem(token) == stem(word) and token not in english.STOP_WORDS
            }
            assert expected <= {
                r["event_id"] for r in hits if r["search_id"] == query["search_id"]
            }
            checked_count += len(expected)
    assert checked_count > 100


def test_fuzzy_search_returns_best_match_per_event(spark):
    summaries = ["audit audit auditor", "auditor", "edit", "au"]
    events = [make_event(n, payload={"s": text}) for n, text in enumerate(summaries)]
    searches_df = frame(
        spark, SAVED_SEARCHES, [{"search_id": 1, "search_text": "AUDT"}]
    )
    matches_df = search.fuzzy_search_events(
        searches_df, frame(spark, AUDIT_EVENTS, events)
    )
    best_matches = collect_sorted_rows(matches_df.drop("search_id"))
    assert best_matches == [
        (0, "audit", 3 / 8),
        (1, "auditor", 3 / 10),
        (3, "au", 2 / 6),
    ]


def test_incremental_index_has_no_duplicates_and_matches_full_scan(
    spark, awkward_dir, store
):
    searches_df, events_df = scan_tables(
        spark, awkward_dir, SAVED_SEARCHES, AUDIT_EVENTS
    )
    for batch_df in (
        events_df.filter("id < 900"),
        events_df.filter("id > 600"),
        events_df,
    ):
        with store.transaction() as txn:
            derived.extend_search_index(txn, batch_df)
    postings_df = store.read(derived.POSTINGS_TABLE)
    assert_same_rows(records(postings_df), records(search.index_events(events_df)))
    full_scan_df = search.search_events(searches_df, events_df).drop(
        "event_type", "timestamp"
    )
    assert_same_rows(
        records(search.search_index(searches_df, postings_df)), records(full_scan_df)
    )
