"""Pseudonyms keep formats and links, and are permutations.  All personal data here is made up."""

import re

from pyspark.sql import functions as F

from logpulse.llm import pseudonyms


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_permutation_covers_its_range(spark):
    rows = spark.range(281 * 26).select(pseudonyms.permuted(F.col("id"), 281, 26, F.lit("t"), "k").alias("to")).collect()
    assert sorted(r.to for r in rows) == list(range(281 * 26))
    assert sum(r.to == i for i, r in enumerate(rows)) < 20


def test_formats_links_and_untouched_text(spark):
    card, wrong = "4111 1111 1111 1111", "4111 1111 1111 1112"
    texts = [
        (1, None), (2, ""), (3, f"pay {card}, not {wrong}."), (4, "card 4111111111111111"), (5, "call +1 (017) 555-7713 or 12"),
        (6, "host 10.0.255.7, not 10.0.256.7 or 1.2.3.4.5"), (7, "born 1990-02-28, 31.12.1999 and 02/28/1990, not 1990-02-30"),
        (8, "é🙂 a.b@mail.example.com!"), (9, "A.B@mail.example.com"), (10, "plain text " * 20_000), (10, "plain text " * 20_000),
    ]
    docs = spark.createDataFrame([(*t, "kept") for t in texts], "doc_id long, text string, parts string")
    rows = pseudonyms.pseudonymised(docs, "key").collect()
    new, counts = {r.doc_id: r.text for r in rows}, {r.doc_id: {k: n for k, n in r.replaced.items() if n} for r in rows}
    assert len(rows) == len(texts) and {r.parts for r in rows} == {"kept"}
    assert (new[1], new[2], new[10]) == (None, "", texts[-1][1]) and counts[10] == {}
    found = re.fullmatch(rf"pay (\d{{4}} \d{{4}} \d{{4}} \d{{4}}), not {wrong}\.", new[3])
    assert found and found[1] != card and luhn(found[1].replace(" ", "")) and counts[3] == {"card": 1}
    assert new[4] == "card " + found[1].replace(" ", "")
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or 12", new[5]) and new[5] != texts[4][1]
    assert re.fullmatch(r"host \d+\.\d+\.\d+\.\d+, not 10\.0\.256\.7 or 1\.2\.3\.4\.5", new[6]) and counts[6] == {"address": 1}
    dates = re.fullmatch(r"born (\d{4})-(\d\d)-(\d\d), \d\d\.\d\d\.\d{4} and (\d\d)/(\d\d)/(\d{4}), not 1990-02-30", new[7])
    assert dates and (dates[1], dates[2], dates[3]) == (dates[6], dates[4], dates[5]) and counts[7] == {"date": 3}
    assert new[8] == f"é🙂 {new[9]}!" and new[9].endswith("@example.org")
    other = {r.doc_id: r.text for r in pseudonyms.pseudonymised(docs, "another").collect()}
    assert other[4] != new[4] and other[10] == new[10]
    assert pseudonyms.pseudonymised(docs.where("false"), "key").collect() == []


def test_national_phones_times_and_accounts(spark):
    # All values are made up; each row has one to replace and a look-alike that stays.
    rows = [
        ("phone", "call 555-123-4567, order 155-123-4567", r"call \d{3}-\d{3}-\d{4}, order 155-123-4567"),
        ("phone", "Tel. 030 1234567, am 01-02-2020", r"Tel. \d{3} \d{7}, am 01-02-2020"),
        ("phone", "tel 01 23 45 67 89; 1 234 567 8901 rows", r"tel \d\d \d\d \d\d \d\d \d\d; 1 234 567 8901 rows"),
        ("date", "at 1990-02-28T10:15, not 1990-02-28Take", r"at \d{4}-\d\d-\d\dT10:15, not 1990-02-28Take"),
        ("iban", "DE89 3704 0044 0532 0130 00 or DE88 3704 0044 0532 0130 00", r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d or DE88 3704 0044 0532 0130 00"),
        ("iban", "GB82WEST12345698765432 AND", r"GB\d\dWEST\d{14} AND"),
        ("iban", "FR1420041010050500013M02606", r"FR\d\d2004\d{13}M\d{5}"),
    ]
    docs = spark.createDataFrame([(n, text) for n, (_, text, _) in enumerate(rows)], "doc_id long, text string")
    for row in pseudonyms.pseudonymised(docs, "key").collect():
        kind, text, shape = rows[row.doc_id]
        assert {k: n for k, n in row.replaced.items() if n} == {kind: 1}, row
        assert re.fullmatch(shape, row.text) and row.text != text, row
        if kind == "iban":
            account = row.text.split(" or ")[0].removesuffix(" AND").replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_all_spellings_of_a_phone_number_stay_linked(spark):
    # Made-up numbers.
    spellings = ["+1 555 123 4567", "+15551234567", "+1 (555) 123-4567", "+1-555-123-4567", "+4930123456", "+49 30 123456"]
    docs = spark.createDataFrame(list(enumerate(spellings)), "doc_id long, text string")
    new = [re.sub(r"\D", "", r.text) for r in pseudonyms.pseudonymised(docs, "key").orderBy("doc_id").collect()]
    assert len(set(new[:4])) == 1 and len(set(new[4:])) == 1
    assert new[0][0] == "1" and new[0] != "15551234567" and new[4][:2] == "49"
