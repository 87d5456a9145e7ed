import re
from datetime import date

from tests.llm.rows import ODD, documents
from tidemark.llm.pseudonyms import (Permutation, alphabet_of, check_digit, permuted_characters, pseudonymous,
                                      pseudonymous_documents, replace_personal)

# All personal data here are made up for the test.
TEXT = "Jo.Doe7@example.org, 4111 1111 1111 1111, born 1980-02-29 or 29.02.1980, call +49 170 1234567, host 10.0.0.1, not 1980-02-31 or 300.1.1.1"


def test_every_size_is_permuted_without_collisions():
    permute = Permutation(b"key")
    for size in (1, 2, 3, 10, 1000, 1025):
        assert sorted(permute(k, size, "x") for k in range(size)) == list(range(size))
    assert [permute(k, 1000, "x") for k in range(9)] != [Permutation(b"other")(k, 1000, "x") for k in range(9)]


def test_formats_and_links_are_kept(spark):
    rows = [(1, TEXT), (2, "again 4111 1111 1111 1111"), (3, "4111111111111111"), *ODD]
    found = {row.doc_id: row for row in pseudonymous(documents(spark, rows), b"key").collect()}
    new = found[1].text
    assert found[1].n_replaced == 6 and re.sub(r"[0-9]+", "0", new[5:]).count("0") >= 10
    card = re.search("([0-9]{4} ){3}[0-9]{4}", new)[0]
    digits = card.replace(" ", "")
    assert card != "4111 1111 1111 1111" and check_digit(digits[:-1]) == digits[-1]
    assert found[2].text == f"again {card}" and found[3].text == digits
    iso, german = re.search(r"born (\S+) or (\S+),", new).groups()
    assert date.fromisoformat(iso) == date(*map(int, reversed(german.split(".")))) != date(1980, 2, 29)
    assert new.endswith("not 1980-02-31 or 300.1.1.1") and "@example.org" in new and "+49 " in new
    for doc_id, text in ODD:
        assert (found[doc_id].text, found[doc_id].n_replaced) == (text, 0)


def test_names_of_all_scripts_change():
    permute = Permutation(b"key")
    for name in ("иван.петров", "łukasz.żółć", "山田.太郎", "たなか", "josé", "मोहित", "محمد", "γιώργος", "김철수", "ÿßµ.o_o"):
        for domain in ("example.org", "пример.example"):
            new, count = replace_personal(f"write to {name}@{domain}, please", permute)
            assert count == 1 and new.startswith("write to ") and new.endswith(f"@{domain}, please")
            kept = sum(a == b for a, b in zip(new[9:], name) if a.isalnum())
            assert len(new) == len(f"write to {name}@{domain}, please") and kept < len(name) / 2


def test_only_changed_values_count():
    assert replace_personal("-.-@example.org", Permutation(b"key")) == ("-.-@example.org", 0)


def test_letters_of_other_scripts_are_permuted_without_collisions():
    permute = Permutation(b"key")
    for c in "яłßई":
        letters = alphabet_of(c)
        assert c in letters and all(alphabet_of(x) == letters for x in letters)
        assert sorted(permuted_characters(x, permute, "name") for x in letters) == sorted(letters)


def test_registered_job_uses_a_new_key_each_time(spark, scratch):
    documents(spark, [(1, TEXT), *ODD]).write.parquet(scratch + "/documents.parquet")
    first, second = ({row.doc_id: tuple(row) for row in pseudonymous_documents(spark, scratch).collect()} for _ in range(2))
    assert first[1][2] == second[1][2] == 6 and first[1][1] != second[1][1]
    assert first[905] == second[905]


def test_empty_table(spark):
    assert pseudonymous(documents(spark, []), b"key").collect() == []
    assert replace_personal("", Permutation(b"key")) == ("", 0)
