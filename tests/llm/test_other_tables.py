"""Vectors, pages and messages: small made-up rows against plain computations."""

import numpy as np
import pytest

from tripflow.llm import languages, quotations


def test_repeated_texts_are_told_apart(spark):
    # Made-up mail: two conversations share a message, and a reply's direct parent is missing.
    rows = [(1, "Lunch?"), (2, "> Lunch?\nYes."), (3, "Cinema?"), (4, "> Cinema?\nYes."), (5, ">> Lunch?\n> Yes.\nWhere?"),
            (6, ">> Cinema?\n> Yes.\nWhich film?"), (7, ">> Which film?\n> this one is lost\nGood."), (8, "Lunch?"), (9, "> Lunch?\nNo.")]
    found = {r.message_id: r.parent_id for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: 4, 7: 6, 8: None, 9: 8}


def test_replies_link_to_quoted_messages(spark):
    # Made-up mail.
    rows = [(1, "Shall we meet on Monday?\nAt nine."), (2, "> shall we meet on  Monday?\nYes!"), (3, ">> Shall we meet on Monday?\n> Yes!\n\nFine."),
            (4, "> nobody wrote this\nHello"), (5, None), (6, "> Shall we meet on Monday?\n> At nine.\nNo."), (None, "lost")]
    found = {r.message_id: r for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [(found[i].parent_id, found[i].conversation_id, found[i].depth) for i in range(1, 7)] == [
        (None, 1, 0), (1, 1, 1), (2, 1, 2), (None, 4, 0), (None, 5, 0), (1, 1, 1)]
    assert found[3].own_text == "Fine." and found[5].own_text == "" and found[None].own_text == "lost"


def test_long_reply_chain(spark):
    rows = [(i, f"> line number {i - 1}\nline number {i}") for i in range(1, 60)]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.depth) for r in found} == {(i, 1, i - 1) for i in range(1, 60)}


def test_languages_use_all_evidence(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None)], "text string, lang string")
    rows = [(i, f"https://a.example.fr/{i}", '<html lang="fr"><p>le chat et le chien</p></html>') for i in range(20)]
    rows += [(100 + i, f"http://b.example.com/{i}", '<html lang="en">the dog and the cat <script>le le le</script></html>') for i in range(20)]
    rows += [(200, "https://a.example.fr/x", "<p>zzz</p>"), (201, "http://b.example.com", "<p>zzz</p>"), (202, None, '<html lang="fr">zzz'), (203, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.language for r in languages.identify_languages(pages, labelled).collect()}
    assert len(found) == len(rows) and {found[i] for i in range(20)} == {"fr"} and {found[100 + i] for i in range(20)} == {"en"}
    assert (found[200], found[201], found[202]) == ("fr", "en", "fr")
    assert languages.identify_languages(pages.limit(0), labelled).count() == 0
    assert languages.identify_languages(pages, labelled.limit(0)).count() == len(rows)
