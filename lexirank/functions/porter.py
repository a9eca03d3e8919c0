"""Porter suffix stripping for one lowercased word.

Follows M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980,
steps 1a to 5, with the conventions the index is defined by:

* words of one or two characters are returned unchanged;
* step 2 rewrites ``bli`` to ``ble`` (the paper has ``abli`` to ``able``) and
  adds ``logi`` to ``log``;
* vowels are a, e, i, o, u, and y when it follows a consonant; every other
  character (digits and accented letters included) is a consonant;
* within a step the first suffix that matches decides, even when its
  condition on the stem then fails.

This is the per-word helper behind :func:`lexirank.functions.text.stem`; the
distributed work (finding the distinct vocabulary, joining it back) is done by
Spark jobs in :mod:`lexirank.operators.stemming`.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")


def _is_consonant(w: str, i: int) -> bool:
    """A ``y`` is a consonant unless it follows one, so a run of them alternates."""
    if w[i] != "y":
        return w[i] not in _VOWELS
    start = i
    while start and w[start - 1] == "y":
        start -= 1
    first = start == 0 or w[start - 1] in _VOWELS
    return first == ((i - start) % 2 == 0)


def _consonants(w: str, end: int):
    """Whether each letter of ``w[:end]`` is a consonant, in one pass."""
    before = False
    for ch in w[:end]:
        before = ch not in _VOWELS and not (ch == "y" and before)
        yield before


def _measure(w: str, end: int) -> int:
    """Number of vowel-consonant sequences in ``w[:end]``."""
    n = 0
    prev_vowel = False
    for cons in _consonants(w, end):
        if cons and prev_vowel:
            n += 1
        prev_vowel = not cons
    return n


def _has_vowel(w: str, end: int) -> bool:
    return not all(_consonants(w, end))


def _double_consonant(w: str, end: int) -> bool:
    """``w[:end]`` ends in two equal consonants."""
    return end >= 2 and w[end - 1] == w[end - 2] and _is_consonant(w, end - 1)


def _cvc(w: str, end: int) -> bool:
    """``w[:end]`` ends consonant-vowel-consonant, the last not w, x or y."""
    if end < 3:
        return False
    i = end - 1
    if not _is_consonant(w, i) or _is_consonant(w, i - 1) or not _is_consonant(w, i - 2):
        return False
    return w[i] not in "wxy"


# Suffix rules of steps 2, 3 and 4 as (suffix, replacement) in the order they
# are tried. Step 2 and 3 rewrite when the stem has m > 0, step 4 deletes when
# the stem has m > 1.
STEP2_RULES = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("logi", "log"),
)
STEP3_RULES = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)
STEP4_SUFFIXES = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _first_match(w: str, suffixes) -> str | None:
    """The first suffix in the step's order that the word ends with."""
    return next((s for s in suffixes if w.endswith(s)), None)


def _step1ab(w: str) -> str:
    if w.endswith("s"):
        if w.endswith("sses"):
            w = w[:-2]
        elif w.endswith("ies"):
            w = w[:-3] + "i"
        elif len(w) < 2 or w[-2] != "s":
            w = w[:-1]
    if w.endswith("eed"):
        if _measure(w, len(w) - 3) > 0:
            w = w[:-1]
        return w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem_end = len(w) - len(suffix)
            if not _has_vowel(w, stem_end):
                return w
            w = w[:stem_end]
            if w.endswith(("at", "bl", "iz")):
                return w + "e"
            if _double_consonant(w, len(w)):
                return w if w[-1] in "lsz" else w[:-1]
            if _measure(w, len(w)) == 1 and _cvc(w, len(w)):
                return w + "e"
            return w
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w, len(w) - 1):
        return w[:-1] + "i"
    return w


def _replace_step(w: str, rules) -> str:
    suffixes = [s for s, _ in rules]
    s = _first_match(w, suffixes)
    if s is None:
        return w
    stem_end = len(w) - len(s)
    if _measure(w, stem_end) > 0:
        return w[:stem_end] + dict(rules)[s]
    return w


def _step4(w: str) -> str:
    s = _first_match(w, STEP4_SUFFIXES)
    if s is None:
        return w
    stem_end = len(w) - len(s)
    if s == "ion":
        # "ion" only counts after s or t; otherwise "ou" is the group's other rule.
        if not (stem_end >= 1 and w[stem_end - 1] in "st"):
            return w
    if _measure(w, stem_end) > 1:
        return w[:stem_end]
    return w


def _step5(w: str) -> str:
    if w.endswith("e"):
        m = _measure(w, len(w) - 1)
        if m > 1 or (m == 1 and not _cvc(w, len(w) - 1)):
            w = w[:-1]
    if w.endswith("l") and _double_consonant(w, len(w)) and _measure(w, len(w)) > 1:
        w = w[:-1]
    return w


def stem_word(word: str) -> str:
    """Stem of one word that is already lowercased."""
    if len(word) <= 2:
        return word
    w = _step1ab(word)
    w = _step1c(w)
    w = _replace_step(w, STEP2_RULES)
    w = _replace_step(w, STEP3_RULES)
    w = _step4(w)
    return _step5(w)


# ---------------------------------------------------------------- the same rules as SQL
#
# A DuckDB statement fragment, used as an independent statement of the stem
# rules in tests: a chain of common table expressions that reads a relation
# ``vocab(token)`` of lowercased words and defines ``stems(token, term)``.
# Consonant and vowel runs are matched with C = [^aeiou][^aeiouy]* and
# V = [aeiouy][aeiou]* after a leading y is written as Y (a consonant), so
# m > 0 is ^(C)?VC and m > 1 is ^(C)?VCVC.

_C = "[^aeiou][^aeiouy]*"
_V = "[aeiouy][aeiou]*"
_M_GT0 = f"^({_C})?{_V}{_C}"
_M_GT1 = f"^({_C})?{_V}{_C}{_V}{_C}"
_ENDS_CONSONANT = f"^({_C})?({_V}{_C})*$"
_CVC = f"^({_C})?({_V}{_C})*[aeiouy][^aeiouwxy]$"
_HAS_VOWEL = "[aeiou]|[^aeiou]y"


def _sql_suffix_case(rules) -> tuple[str, str]:
    match = " ".join(f"WHEN ends_with(w, '{s}') THEN '{s}'" for s, _ in rules)
    repl = " ".join(f"WHEN '{s}' THEN '{r}'" for s, r in rules)
    return f"CASE {match} END", f"CASE suf {repl} END"


def _stem(width: str) -> str:
    return f"left(w, length(w) - {width})"


_S2_MATCH, _S2_REPL = _sql_suffix_case(STEP2_RULES)
_S3_MATCH, _S3_REPL = _sql_suffix_case(STEP3_RULES)
_S4_MATCH = "CASE " + " ".join(
    f"WHEN ends_with(w, '{s}') THEN "
    + ("CASE WHEN regexp_matches(left(w, length(w) - 3), '[st]$') THEN 'ion' ELSE '' END" if s == "ion" else f"'{s}'")
    for s in STEP4_SUFFIXES) + " END"

PORTER_SQL_CTES = f"""
p0 AS (
  SELECT token, length(token) <= 2 AS short,
         CASE WHEN starts_with(token, 'y') THEN 'Y' || substr(token, 2) ELSE token END AS w
  FROM vocab),
p1a AS (
  SELECT token, short, CASE
    WHEN short THEN w
    WHEN ends_with(w, 'sses') THEN {_stem('2')}
    WHEN ends_with(w, 'ies') THEN {_stem('3')} || 'i'
    WHEN ends_with(w, 'ss') THEN w
    WHEN ends_with(w, 's') THEN {_stem('1')}
    ELSE w END AS w
  FROM p0),
p1b0 AS (
  SELECT token, short, w,
    CASE WHEN NOT short AND ends_with(w, 'eed') AND regexp_matches({_stem('3')}, '{_M_GT0}')
         THEN {_stem('1')} END AS eed,
    CASE WHEN short OR ends_with(w, 'eed') THEN NULL
         WHEN ends_with(w, 'ed') AND regexp_matches({_stem('2')}, '{_HAS_VOWEL}') THEN {_stem('2')}
         WHEN ends_with(w, 'ing') AND regexp_matches({_stem('3')}, '{_HAS_VOWEL}') THEN {_stem('3')}
    END AS s
  FROM p1a),
p1b AS (
  SELECT token, short, CASE
    WHEN eed IS NOT NULL THEN eed
    WHEN s IS NULL THEN w
    WHEN ends_with(s, 'at') OR ends_with(s, 'bl') OR ends_with(s, 'iz') THEN s || 'e'
    WHEN length(s) >= 2 AND right(s, 1) = substr(s, length(s) - 1, 1)
         AND regexp_full_match(s, '{_ENDS_CONSONANT}')
      THEN CASE WHEN right(s, 1) IN ('l', 's', 'z') THEN s ELSE left(s, length(s) - 1) END
    WHEN regexp_matches(s, '{_M_GT0}') AND NOT regexp_matches(s, '{_M_GT1}')
         AND length(s) >= 3 AND regexp_full_match(s, '{_CVC}') THEN s || 'e'
    ELSE s END AS w
  FROM p1b0),
p1c AS (
  SELECT token, short, CASE
    WHEN NOT short AND ends_with(w, 'y') AND regexp_matches({_stem('1')}, '{_HAS_VOWEL}')
      THEN {_stem('1')} || 'i'
    ELSE w END AS w
  FROM p1b),
p2s AS (SELECT token, short, w, CASE WHEN short THEN NULL ELSE {_S2_MATCH} END AS suf FROM p1c),
p2 AS (
  SELECT token, short, CASE
    WHEN suf IS NOT NULL AND regexp_matches(left(w, length(w) - length(suf)), '{_M_GT0}')
      THEN left(w, length(w) - length(suf)) || {_S2_REPL}
    ELSE w END AS w
  FROM p2s),
p3s AS (SELECT token, short, w, CASE WHEN short THEN NULL ELSE {_S3_MATCH} END AS suf FROM p2),
p3 AS (
  SELECT token, short, CASE
    WHEN suf IS NOT NULL AND regexp_matches(left(w, length(w) - length(suf)), '{_M_GT0}')
      THEN left(w, length(w) - length(suf)) || {_S3_REPL}
    ELSE w END AS w
  FROM p3s),
p4s AS (SELECT token, short, w, CASE WHEN short THEN NULL ELSE {_S4_MATCH} END AS suf FROM p3),
p4 AS (
  SELECT token, short, CASE
    WHEN suf IS NOT NULL AND suf <> '' AND regexp_matches(left(w, length(w) - length(suf)), '{_M_GT1}')
      THEN left(w, length(w) - length(suf))
    ELSE w END AS w
  FROM p4s),
p5a AS (
  SELECT token, short, CASE
    WHEN NOT short AND ends_with(w, 'e') AND (
           regexp_matches({_stem('1')}, '{_M_GT1}')
        OR (regexp_matches({_stem('1')}, '{_M_GT0}')
            AND NOT (length(w) - 1 >= 3 AND regexp_full_match({_stem('1')}, '{_CVC}'))))
      THEN {_stem('1')}
    ELSE w END AS w
  FROM p4),
p5b AS (
  SELECT token, CASE
    WHEN NOT short AND ends_with(w, 'll') AND regexp_matches(w, '{_M_GT1}') THEN {_stem('1')}
    ELSE w END AS w
  FROM p5a),
stems AS (
  SELECT token, CASE WHEN starts_with(w, 'Y') THEN 'y' || substr(w, 2) ELSE w END AS term
  FROM p5b)
"""
