import pytest

from lexirank.functions.porter import stem_word

CASES = {
    # Step 1a
    "caresses": "caress", "ponies": "poni", "cats": "cat", "caress": "caress",
    # Step 1b
    "feed": "feed", "agreed": "agre", "disabled": "disabl", "matting": "mat",
    "mating": "mate", "milling": "mill", "hoping": "hope", "filing": "file",
    "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    # Short words stay
    "is": "is", "s": "s", "as": "as",
    # Step 1a drops s, three letters
    "has": "ha",
    # Departures from the paper: bli -> ble, logi -> log
    "possibly": "possibl", "analogy": "analog",
    # Stems spelled like stop words
    "used": "us", "one": "on",
    # Steps 2 to 5
    "relational": "relat", "conditional": "condit", "generalization": "gener",
    "hopeful": "hope", "adjustment": "adjust", "controll": "control", "roll": "roll",
    "happy": "happi", "sky": "sky", "triplicate": "triplic", "electriciti": "electr",
    "irritant": "irrit", "replacement": "replac", "adoption": "adopt", "effective": "effect",
    "bowdlerize": "bowdler", "probate": "probat", "cease": "ceas", "rate": "rate",
    "callousness": "callous", "homologou": "homolog", "communism": "commun",
    # Words of the published queries
    "mechanism": "mechan", "transonic": "transon", "interaction": "interact",
    "properties": "properti", "photoelastic": "photoelast", "materials": "materi",
}


@pytest.mark.parametrize("word,expected", sorted(CASES.items()))
def test_stems(word, expected):
    assert stem_word(word) == expected


def test_digits_and_accents_are_consonants():
    # Digits are consonants, so 'x2' holds no vowel and step 1c keeps the y.
    assert stem_word("x2y") == "x2y"
    # An accented letter is a consonant: no vowel before 'ing' in 'ßing'.
    assert stem_word("ßing") == "ßing"
    assert stem_word("côtés") == "côté"


def test_ion_needs_s_or_t():
    assert stem_word("adoption") == "adopt"
    assert stem_word("champion") == "champion"


def test_long_run_of_y():
    assert stem_word("y" * 5000 + "ness") == "y" * 5000
