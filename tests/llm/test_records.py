"""Web archives and pseudonyms."""

import hashlib
import os
import re

from pyspark.sql import functions as F

from tests.llm.odd_rows import no_documents, odd_documents
from txnrisk.llm import warc
from txnrisk.llm.pseudonyms import Feistel, Pseudonyms, _luhn, pseudonymise

LONG = "<p>" + "same page " * 20


def test_archive_round_trip(spark, monkeypatch, scratch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    rows = [
        (5, "http://b.example.com/x?q=1#top", LONG), (2, "https://B.example.com:443/x?q=1", LONG), (9, None, LONG),
        (3, "http://a.example.com", "short"), (4, "http://a.example.com/", "short"), (6, "http://[bad", None),
        (7, "http://c.example.com/a b\r\nX: y", "Ünï\r\n\r\nWARC/1.1"), (None, "http://d.example.com", ""), (3, "http://a.example.com", "short"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    warc.write_archives(pages, scratch + "/w")
    found = warc.read_records(warc.all_captures(spark, scratch + "/w"), scratch + "/w").collect()
    got = sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found), key=str)
    expected = []
    for page_id, _, html in rows:
        body = (html or "").encode()
        again = html == LONG and page_id != 2
        expected.append((page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", 2 if again else None))
    assert got == sorted(expected, key=str)
    assert {r["page_id"]: r["payload"] for r in found}[7].decode() == rows[6][2]
    # Both spellings of the URL have one key, found by the index alone.
    assert sorted(c["page_id"] for c in warc.look_up(spark, scratch + "/w", "http://b.example.com/x?q=1").collect()) == [2, 5]
    assert warc.look_up(spark, scratch + "/w", "http://nowhere.example.com/").count() == 0


def test_look_up_of_a_url_with_captures_in_many_blocks(spark, monkeypatch, scratch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 2)
    pages = spark.range(40).selectExpr("id page_id", "concat('http://x.example.com/', if(id % 3 = 0, 'hot', string(id))) url", "'' html")
    warc.write_archives(pages, scratch + "/w")
    found = lambda path: sorted(c["page_id"] for c in warc.look_up(spark, scratch + "/w", "http://x.example.com/" + path).collect())
    assert found("hot") == list(range(0, 40, 3))
    assert [found(str(i)) for i in (1, 2, 38)] == [[1], [2], [38]]
    records = warc.read_records(warc.look_up(spark, scratch + "/w", "http://x.example.com/hot"), scratch + "/w")
    assert records.where("url = 'http://x.example.com/hot'").count() == 14


def test_archive_of_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/w")
    assert warc.read_records(warc.all_captures(spark, scratch + "/w"), scratch + "/w").count() == 0
    assert warc.look_up(spark, scratch + "/w", "http://a.example.com").count() == 0


def test_network_permutes_every_set_without_fixed_values():
    network = Feistel("k")
    for size in (2, 3, 10, 97, 366):
        image = [network.permute("x", v, size) for v in range(size)]
        assert sorted(image) == list(range(size)) and all(a != b for a, b in enumerate(image))
        assert [network.permute("x", v, size, back=True) for v in image] == list(range(size))


def test_values_keep_their_format_and_stay_linked():
    # Made-up personal data for the test.
    text = ("Card 4111 1111 1111 1111, again 4111-1111-1111-1111; call +1 (017) 555-7713 or mail jo.doe7@mail.example.com. "
            "From 10.0.0.1 on 2024-02-29, that is 29.02.2024; version 3.0 of 1999, 31.02.2024 and 999.1.1.1 stay. token = \"" + "0a" * 20 + '"')
    new, kinds = Pseudonyms("k").replace(text)
    assert sorted(kinds) == ["account", "account", "date", "date", "email", "ip", "phone", "token"]
    shape = lambda s: re.sub("[a-z]", "a", re.sub(r"\d", "9", s))
    assert shape(new.split("From")[0]) == shape(text.split("From")[0])
    cards = [re.sub(r"\D", "", c) for c in re.findall(r"\d{4}(?:[ -]\d{4}){3}", new)]
    assert cards[0] == cards[1] != "4" + "1" * 15 and _luhn(cards[0]) % 10 == 0
    year, month, day = re.search(r"on (\d{4})-(\d\d)-(\d\d)", new).groups()
    assert f"that is {day}.{month}.{year}" in new
    assert "version 3.0 of 1999, 31.02.2024 and 999.1.1.1 stay" in new
    assert Pseudonyms("k", back=True).replace(new)[0] == text
    assert Pseudonyms("other").replace(text)[0] != new


def test_further_forms_of_personal_data_are_replaced():
    # Made-up personal data for the test.
    values = {
        "phone": ["+49 170 1234567", "017.555.7713", "+1 (017) 555-7713", "+33 6 12 34 56 78", "+1.017.555.7713", "0170 1234567",
                  "(030) 1234567", "030 1234 56789", "+49 (0)170 1234567"],
        "date": ["12/31/2024", "02-29-2024", "31/12/2024"], "social": ["123-45-6789", "912-70-1234"],
    }
    for key in map(str, range(40)):
        for kind, texts in values.items():
            for text in texts:
                new, kinds = Pseudonyms(key).replace(f"It is {text}.")
                assert kinds == [kind] and text not in new and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"It is {text}.")
                assert Pseudonyms(key, back=True).replace(new)[0] == f"It is {text}."
    plain = "Sums of 12.345.678 and +3.14159265, +10 20 30, 13/31/2024, 000-12-3456, 10.0.19041 stay."
    assert Pseudonyms("k").replace(plain) == (plain, [])


def test_one_day_and_one_number_keep_one_pseudonym_in_all_forms():
    # Made-up dates and phone numbers for the test.
    digits = lambda text: re.sub(r"\D", "", text)
    for key in map(str, range(200)):
        swap = lambda text: Pseudonyms(key).replace(text)[0]
        month, day, year = swap("12/31/2024").split("/")
        assert swap("2024-12-31") == f"{year}-{month}-{day}" and swap("31.12.2024") == f"{day}.{month}.{year}"
        year, month, day = swap("2024-03-05").split("-")
        assert swap("05/03/2024") == f"{day}/{month}/{year}"
        assert digits(swap("+1 017 555 7713")) == digits(swap("+10175557713")) == digits(swap("+1 (017) 555-7713"))
        assert digits(swap("+49 170 1234567")) == digits(swap("+491701234567"))


def test_pseudonyms_of_odd_rows(spark, sf_mid):
    docs = odd_documents(spark)
    assert pseudonymise(docs, "k").where("size(replaced) = 0").select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0
    assert pseudonymise(no_documents(spark), "k").count() == 0
    whole = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    back = pseudonymise(pseudonymise(whole, "k"), "k", back=True)
    assert back.select("doc_id", "text").exceptAll(whole.select("doc_id", "text")).count() == 0
