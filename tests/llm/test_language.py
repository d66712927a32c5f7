from __future__ import annotations

from tests.llm.texts import ODD, frame, invented
from tidemark.llm.language import fit_languages, identify_languages


def test_held_out_texts_get_their_language(spark):
    letters = {"aa": "abcdefgh", "bb": "ghijklmno", "cc": "приветмо"}
    made = [(invented(40, 100 * k + i, chars), lang) for k, (lang, chars) in enumerate(letters.items()) for i in range(40)]
    model = fit_languages(frame(spark, [t for t, _ in made[::2]], [lang for _, lang in made[::2]]))
    found = identify_languages(frame(spark, [t for t, _ in made[1::2]], [lang for _, lang in made[1::2]]), model).collect()
    assert all(row.lang_pred == row.lang and 0 <= row.score <= 1 for row in found)


def test_odd_texts_and_no_labels(spark):
    model = fit_languages(frame(spark, ["some text", "autre texte"], ["en", "fr"]))
    found = {row.doc_id: row for row in identify_languages(frame(spark, ODD), model).collect()}
    assert [found[i].lang_pred == "und" for i in range(len(ODD))] == [True, True, True, False, False, True, False, False, False, False]
    assert found[8].lang_pred == found[9].lang_pred
    empty = fit_languages(frame(spark, ["unlabelled"]))
    assert identify_languages(frame(spark, ["a text"]), empty).first().lang_pred == "und"
