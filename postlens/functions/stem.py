"""Per-word stemmers: the published Snowball rules for English, Dutch and Indonesian.

These are small pure functions of one folded word. They run inside Arrow-batched
pandas UDFs (see ``operators/stemming.py``) with a per-batch memo, so each
distinct word of a batch is stemmed once. Words of other languages, and a null
language, come back unchanged.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# English (Snowball "Porter2")
# ---------------------------------------------------------------------------

_EN_VOWELS = "aeiouy"

# Words with a fixed stem, and words left as they are (Snowball English exceptions).
_EN_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left unchanged after step 1a.
_EN_AFTER_1A = {"inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"}
# Prefixes whose end marks the start of region R1.
_EN_R1_PREFIXES = ("gener", "commun", "arsen")
_EN_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_EN_LI_ENDINGS = "cdeghkmnrt"

# Step 2 suffixes and replacements (applied when the suffix lies in R1).
_EN_STEP2 = [
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
    ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
]
# Step 3 suffixes and replacements (in R1; 'ative' needs R2).
_EN_STEP3 = [
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
]
# Step 4 suffixes deleted when in R2 ('ion' also needs a preceding s or t).
_EN_STEP4 = [
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti",
    "ous", "ive", "ize", "ion", "al", "er", "ic",
]


def _is_en_vowel(ch: str) -> bool:
    return ch in _EN_VOWELS


def _region_after_vc(w: str, start: int, is_vowel) -> int:
    """Index after the first non-vowel that follows a vowel, searching from ``start``."""
    for i in range(start + 1, len(w)):
        if not is_vowel(w[i]) and is_vowel(w[i - 1]):
            return i + 1
    return len(w)


def _en_regions(w: str) -> tuple[int, int]:
    r1 = None
    for p in _EN_R1_PREFIXES:
        if w.startswith(p):
            r1 = len(p)
            break
    if r1 is None:
        r1 = _region_after_vc(w, 0, _is_en_vowel)
    r2 = _region_after_vc(w, r1, _is_en_vowel) if r1 < len(w) else len(w)
    return r1, r2


def _en_short_syllable_end(w: str) -> bool:
    """Whether ``w`` ends in a short syllable."""
    n = len(w)
    if n == 2:
        return _is_en_vowel(w[0]) and not _is_en_vowel(w[1])
    if n >= 3:
        return (
            not _is_en_vowel(w[-3])
            and _is_en_vowel(w[-2])
            and not _is_en_vowel(w[-1])
            and w[-1] not in "wxY"
        )
    return False


def _en_is_short(w: str, r1: int) -> bool:
    return r1 >= len(w) and _en_short_syllable_end(w)


def _has_vowel(s: str) -> bool:
    return any(_is_en_vowel(c) for c in s)


def stem_english(word: str) -> str:
    w = word
    if len(w) <= 2:
        return w
    if w.startswith("'"):
        w = w[1:]
    if w in _EN_EXCEPTIONS:
        return _EN_EXCEPTIONS[w]
    # Mark consonant y.
    chars = list(w)
    if chars and chars[0] == "y":
        chars[0] = "Y"
    for i in range(1, len(chars)):
        if chars[i] == "y" and chars[i - 1] in _EN_VOWELS:
            chars[i] = "Y"
    w = "".join(chars)
    r1, r2 = _en_regions(w)

    # Step 0: possessive endings.
    for suf in ("'s'", "'s", "'"):
        if w.endswith(suf):
            w = w[: -len(suf)]
            break

    # Step 1a.
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ied") or w.endswith("ies"):
        w = w[:-2] if len(w) > 4 else w[:-1]
    elif w.endswith("us") or w.endswith("ss"):
        pass
    elif w.endswith("s"):
        if _has_vowel(w[:-2]):
            w = w[:-1]
    if w in _EN_AFTER_1A:
        return w

    # Step 1b.
    for suf in ("eedly", "ingly", "edly", "eed", "ing", "ed"):
        if w.endswith(suf):
            stem = w[: -len(suf)]
            if suf in ("eed", "eedly"):
                if len(w) - len(suf) >= r1:
                    w = stem + "ee"
            elif _has_vowel(stem):
                w = stem
                if w.endswith(("at", "bl", "iz")):
                    w += "e"
                elif w.endswith(_EN_DOUBLES):
                    w = w[:-1]
                elif _en_is_short(w, r1):
                    w += "e"
            break

    # Step 1c.
    if len(w) > 2 and w[-1] in "yY" and not _is_en_vowel(w[-2]):
        w = w[:-1] + "i"

    # Step 2.
    for suf, rep in _EN_STEP2:
        if w.endswith(suf):
            if len(w) - len(suf) >= r1:
                stem = w[: -len(suf)]
                if suf == "ogi":
                    if stem.endswith("l"):
                        w = stem + rep
                elif suf == "li":
                    if stem and stem[-1] in _EN_LI_ENDINGS:
                        w = stem
                else:
                    w = stem + rep
            break

    # Step 3.
    for suf, rep in _EN_STEP3:
        if w.endswith(suf):
            if len(w) - len(suf) >= r1:
                if suf == "ative":
                    if len(w) - len(suf) >= r2:
                        w = w[: -len(suf)]
                else:
                    w = w[: -len(suf)] + rep
            break

    # Step 4.
    for suf in _EN_STEP4:
        if w.endswith(suf):
            if len(w) - len(suf) >= r2:
                stem = w[: -len(suf)]
                if suf == "ion":
                    if stem.endswith(("s", "t")):
                        w = stem
                else:
                    w = stem
            break

    # Step 5.
    if w.endswith("e"):
        at = len(w) - 1
        if at >= r2 or (at >= r1 and not _en_short_syllable_end(w[:-1])):
            w = w[:-1]
    elif w.endswith("l"):
        if len(w) - 1 >= r2 and w[:-1].endswith("l"):
            w = w[:-1]

    return w.replace("Y", "y")


# ---------------------------------------------------------------------------
# Dutch (Snowball)
# ---------------------------------------------------------------------------

_NL_VOWELS = "aeiouyè"


def _is_nl_vowel(ch: str) -> bool:
    return ch in _NL_VOWELS


def _nl_undouble(w: str) -> str:
    return w[:-1] if w.endswith(("kk", "dd", "tt")) else w


def _nl_valid_en(stem: str) -> bool:
    return bool(stem) and not _is_nl_vowel(stem[-1]) and not stem.endswith("gem")


def stem_dutch(word: str) -> str:
    accents = str.maketrans("äëïöüáéíóú", "aeiouaeiou")
    w = word.translate(accents)
    chars = list(w)
    if chars and chars[0] == "y":
        chars[0] = "Y"
    for i in range(1, len(chars)):
        if chars[i] == "y" and chars[i - 1] in _NL_VOWELS:
            chars[i] = "Y"
        elif (
            chars[i] == "i"
            and chars[i - 1] in _NL_VOWELS
            and i + 1 < len(chars)
            and chars[i + 1] in _NL_VOWELS
        ):
            chars[i] = "I"
    w = "".join(chars)
    r1 = max(_region_after_vc(w, 0, _is_nl_vowel), 3)
    r2 = _region_after_vc(w, r1, _is_nl_vowel) if r1 < len(w) else len(w)
    r1 = min(r1, len(w))

    def in_r1(suf_len: int) -> bool:
        return len(w) - suf_len >= r1

    def in_r2(suf_len: int) -> bool:
        return len(w) - suf_len >= r2

    # Step 1.
    if w.endswith("heden"):
        if in_r1(5):
            w = w[:-5] + "heid"
    elif w.endswith(("ene", "en")):
        n = 3 if w.endswith("ene") else 2
        if in_r1(n) and _nl_valid_en(w[:-n]):
            w = _nl_undouble(w[:-n])
    elif w.endswith(("se", "s")):
        n = 2 if w.endswith("se") else 1
        stem = w[:-n]
        if in_r1(n) and stem and not _is_nl_vowel(stem[-1]) and stem[-1] != "j":
            w = stem

    # Step 2.
    e_found = False
    if w.endswith("e") and in_r1(1) and len(w) > 1 and not _is_nl_vowel(w[-2]):
        w = _nl_undouble(w[:-1])
        e_found = True

    # Step 3a.
    if w.endswith("heid") and in_r2(4) and not w[:-4].endswith("c"):
        w = w[:-4]
        if w.endswith("en") and in_r1(2) and _nl_valid_en(w[:-2]):
            w = _nl_undouble(w[:-2])

    # Step 3b.
    if w.endswith(("end", "ing")):
        if in_r2(3):
            w = w[:-3]
            if w.endswith("ig") and in_r2(2) and not w[:-2].endswith("e"):
                w = w[:-2]
            else:
                w = _nl_undouble(w)
    elif w.endswith("ig"):
        if in_r2(2) and not w[:-2].endswith("e"):
            w = w[:-2]
    elif w.endswith("lijk"):
        if in_r2(4):
            w = w[:-4]
            if w.endswith("e") and in_r1(1) and len(w) > 1 and not _is_nl_vowel(w[-2]):
                w = _nl_undouble(w[:-1])
    elif w.endswith("baar"):
        if in_r2(4):
            w = w[:-4]
    elif w.endswith("bar"):
        if in_r2(3) and e_found:
            w = w[:-3]

    # Step 4: undouble a vowel in a final consonant-vowel-vowel-consonant.
    if len(w) >= 4:
        c, v1, v2, d = w[-4], w[-3], w[-2], w[-1]
        if (
            not _is_nl_vowel(c)
            and v1 == v2
            and v1 in "aeou"
            and not _is_nl_vowel(d)
            and d != "I"
        ):
            w = w[:-2] + d

    return w.replace("I", "i").replace("Y", "y")


# ---------------------------------------------------------------------------
# Indonesian (Snowball, after the rule-based stemmer of Tala)
# ---------------------------------------------------------------------------

_ID_VOWELS = "aeiou"


def _id_measure(w: str) -> int:
    return sum(1 for c in w if c in _ID_VOWELS)


def stem_indonesian(word: str) -> str:
    w = word
    measure = _id_measure(w)
    if measure <= 2:
        return w
    prefix = 0

    # Particles, then possessive pronouns.
    for suf in ("kah", "lah", "pun"):
        if w.endswith(suf) and measure > 2:
            w = w[:-3]
            measure -= 1
            break
    for suf in ("nya", "ku", "mu"):
        if w.endswith(suf) and measure > 2:
            w = w[: -len(suf)]
            measure -= 1
            break

    def remove_suffix(w: str, measure: int) -> tuple[str, int]:
        if measure <= 2:
            return w, measure
        if w.endswith("kan") and prefix not in (3, 2):
            return w[:-3], measure - 1
        if w.endswith("an") and prefix != 1:
            return w[:-2], measure - 1
        if w.endswith("i") and prefix <= 2 and not w[:-1].endswith("s"):
            return w[:-1], measure - 1
        return w, measure

    def second_prefix(w: str, measure: int) -> tuple[str, int, int]:
        """Remove pe/ber/per/bel-type prefixes; returns (word, measure, prefix code)."""
        if measure <= 2:
            return w, measure, 0
        if w.startswith("belajar"):
            return w[3:], measure - 1, 4
        if w.startswith("ber") or w.startswith("per"):
            code = 2 if w.startswith("ber") else 4
            return w[3:], measure - 1, code
        if w.startswith("be") and len(w) > 4 and w[2] not in _ID_VOWELS and w[3:5] == "er":
            return w[2:], measure - 1, 2
        if w.startswith("pe") and len(w) > 2 and w[2] not in "rl":
            return w[2:], measure - 1, 4
        return w, measure, 0

    # First-order prefixes.
    first = None
    if measure > 2:
        for p, code in (
            ("meng", 1), ("meny", 1), ("mem", 1), ("men", 1), ("me", 1),
            ("peng", 3), ("peny", 3), ("pem", 3), ("pen", 3),
            ("di", 1), ("ter", 1), ("ke", 3),
        ):
            if w.startswith(p):
                rest = w[len(p):]
                if p in ("meny", "peny"):
                    if rest[:1] in _ID_VOWELS and rest:
                        first = ("s" + rest, code)
                    else:
                        continue
                elif p in ("mem", "pem"):
                    first = (("p" + rest) if rest[:1] in _ID_VOWELS and rest else rest, code)
                else:
                    first = (rest, code)
                break
    if first is not None:
        w, prefix = first
        measure -= 1
        before = w
        w, measure = remove_suffix(w, measure)
        if w != before:
            w, measure, _ = second_prefix(w, measure)
        return w
    w2, measure2, code = second_prefix(w, measure)
    if code:
        prefix = code
    w2, measure2 = remove_suffix(w2, measure2)
    return w2


STEMMERS = {
    "en": stem_english,
    "nl": stem_dutch,
    "id": stem_indonesian,
    "in": stem_indonesian,
    "ms": stem_indonesian,
}


def stem_word(language: str | None, word: str | None) -> str | None:
    """Stem one word with its language's rules; unknown languages and nulls pass through."""
    if word is None:
        return None
    fn = STEMMERS.get(language) if language is not None else None
    return fn(word) if fn is not None and word else word
