"""Personal data against plain regular expressions, and the contexts learned from it. All of it is made up."""

import hashlib
import re

import time

from peerlens.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return True


def plain_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text or "") if passes(kind, m[0])]
    return [(f"{kind}:{a}:{b}", kind) for a, _, b, kind in sorted(found)]


TEXTS = [
    None,
    "",
    "a@b.c_d@e.f and x.y+z@mail-1.example.com. @no.one a@b a@b..c é𝄞 me@ü.de ok@host.org",
    "𝄞𝄞 1.2.3.4.5.6.7.8 256.1.1.1 0255.001.2.3 1.2.3 99999.1.1.1.1",
    "4111 1111-1111 1111 4111111111111112 4111  1111 1111 1111 0000000000000000000 12-",
    "+1 (988) 555-2485 +49 30 1234567890123456 +1((((( +12 345-678 9) and +1-2",
    "9" * 5000 + " " + "1." * 5000 + " " + "a.b@" + "c." * 3000 + "d " + "x" * 20000,
    "Call +1 (988) 555-2485,4111111111111111\n10.0.0.1",
]


def test_formats_match_plain_patterns(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "1.1.1.1", None), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = pii.personal_data_report(docs).collect()
    assert len(found) == len(rows)
    for (doc, text, _), row in zip(rows, found):
        expected = plain_spans(text)
        listed = ",".join(s for s, _ in expected)
        assert (row.doc_id, row.spans) == (doc, listed)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for _, k in expected) for kind in PLAIN]


def test_words_before_seeds_find_unseen_identifiers(spark):
    seeds = [f"text and mailbox user{i}@example.com more" for i in range(12)]
    noise = [f"the user{i}@example.com and the {i}th of the {i + 40} parts" for i in range(12)]
    unseen = ["please use Mailbox (user7#intern), thanks", "the 7th mailbox is full"]
    docs = spark.createDataFrame(list(enumerate(seeds + noise + unseen)), "doc_id long, text string")
    assert pii.learn_contexts(docs) == {"email": ["mailbox"]}
    found = {r.doc_id: r for r in pii.personal_data_report(docs).collect()}
    start = unseen[0].index("user7")
    assert found[24].spans == f"email:{start}:{start + len('user7#intern')}"
    assert (found[24].n_email, found[25].spans) == (0, "")
    assert all(found[i].spans == ",".join(s for s, _ in plain_spans(t)) for i, t in enumerate(seeds + noise))


def test_no_documents(spark):
    assert pii.personal_data_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_context_counts_by_itself_however_many_seeds_others_have(spark):
    texts = [f"a mailbox user{i}@example.com" for i in range(900)] + [f"a postfach nutzer{i}@example.com" for i in range(6)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "Postfach nutzer7#intern")], "doc_id long, text string")
    assert pii.personal_data_report(docs).where("doc_id is null").first().spans == "email:9:23"


def test_cards_written_in_groups_teach_their_context(spark):
    # Made-up numbers with a valid check digit.
    numbers = [n for n in (f"4{i:03} 1111 2222 333{d}" for i in range(30) for d in range(10)) if passes("card", n)]
    docs = spark.createDataFrame([*enumerate(f"my card {n} is" for n in numbers), (None, "card 77-XK12")], "doc_id long, text string")
    assert pii.personal_data_report(docs).where("doc_id is null").first().spans == "card:5:12"


def test_a_text_with_very_many_addresses_takes_linear_time(spark):
    n = 20_000
    text = " ".join(f"host 10.{k % 200}.{k // 200}.7" for k in range(n))
    start = time.monotonic()
    row = pii.personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_ip == n and row.spans.count(",") == n - 1
    assert time.monotonic() - start < 60


def test_found_identifiers_bring_up_further_words(spark):
    # Made-up card numbers with a valid check digit, and made-up member numbers.
    numbers = [n for n in (f"4{i:03} 1111 2222 333{d}" for i in range(30) for d in range(10)) if passes("card", n)]
    member = "membership" * 6
    texts = [f"my card {n} is" for n in numbers] + [f"my card K{k}-77" for k in range(6)] + [f"{member} K{k}-77" for k in range(6)]
    docs = spark.createDataFrame([*enumerate(texts), (None, f"a {member} K9-99.")], "doc_id long, text string")
    assert pii.learn_contexts(docs) == {"card": ["card", member]}
    assert pii.personal_data_report(docs).where("doc_id is null").first().spans == "card:63:68"
