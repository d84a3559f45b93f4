"""Which texts the language model accepts."""

import random

from librarium.llm import language

WORDS = {
    "en": "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass".split(),
}


def labelled(spark, wrong):
    """Texts made up of common words, of which a share ``wrong`` has the other language's label."""
    draw = random.Random(7)
    rows = []
    for i in range(1000):
        lang = ("en", "de")[i % 2]
        text = " ".join(draw.choices(WORDS[lang], k=draw.randrange(8, 120)))
        rows.append((i, text, lang if draw.random() >= wrong else {"en": "de", "de": "en"}[lang]))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_unknown_languages_go_and_known_ones_stay_whatever_the_labels(spark):
    draw = random.Random(8)
    # Made up for the test: letters in no order, a key, and sentences in scripts that no labelled text has.
    noise = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz   ", k=400))
    strange = [noise, "Съешь же ещё этих мягких французских булок", "Η γρήγορη καφέ αλεπού πηδάει", "今天天气很好，我们去公园散步吧"]
    with_key = "it was not what they had " + "".join(draw.choices("0123456789abcdef", k=120)) + "0"
    for wrong in (0, 0.02, 0.05):
        docs = labelled(spark, wrong)
        model = language.fit(docs)
        assert not any(model.predict(text)[2] for text in strange)
        assert model.predict(with_key)[::2] == ("en", True)
        assert language.keep_known_languages(docs, docs).count() == docs.count()
