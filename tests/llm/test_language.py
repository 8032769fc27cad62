"""Words of scripts that write vowels and accents as marks of their own."""

import unicodedata

from gapwise.llm.language import UNKNOWN, LanguageModel


def test_words_keep_their_marks():
    model = LanguageModel([("hi", "हिन्दी", 5), ("mr", "हिन", 9), ("mr", "दी", 9)], {"hi": 5, "mr": 18})
    assert model.predictor.predict("हिन्दी हिन्दी")[0] == "hi"
    accented = unicodedata.normalize("NFD", "schön")
    model = LanguageModel([("de", accented, 5), ("xx", "scho", 9), ("xx", "n", 9)], {"de": 5, "xx": 18})
    assert model.predictor.predict(accented)[0] == "de"


def test_texts_without_letters_have_no_language():
    model = LanguageModel([("en", "the", 9)], {"en": 9})
    for text in (None, "", "12 ² ½ _", "\u0301"):
        assert model.predictor.predict(text) == (UNKNOWN, 0.0)
