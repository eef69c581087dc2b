"""Personal data replaced by made-up data of the same kind and format.

E-mail addresses, phone and card numbers, IP addresses, account numbers and
names after a title are found by pattern.  Each is replaced through a keyed
permutation that moves every character within its own class: digits stay
digits, vowels stay vowels of the same script and case, punctuation stays.  So
equal originals get equal surrogates everywhere, different originals get
different ones, and no table of names has to be kept or shared.  The title
before a name stays, and common given names are exchanged within their gender.
Words of a name found after a title are replaced wherever else the text has them.

Everything is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

import hashlib
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import read_table

TITLES = ("Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа")
PARTICLES = "von|van|der|den|zu|de|la|le|du|del|della|di|da|dos|bin|al|y"
_LETTER = r"[\p{L}\p{M}]"
_TITLES = rf"(?:(?:{'|'.join(TITLES)})\.? )+"
#: A word of a name: inner capitals and O'Neill belong to it, the 's after it doesn't.
_WORD = rf"\p{{Lu}}(?:{_LETTER}|['’](?=\p{{Lu}}))*"
_NAME = rf"(?:(?:{PARTICLES}) )*(?:\p{{Lu}}\. ?)*(?:(?:{PARTICLES}) )*(?!{_TITLES}){_WORD}(?:-{_LETTER}+(?:['’]\p{{Lu}}{_LETTER}*)?)*"
#: What is replaced within a name.
_NAME_PART = rf"(?<!{_LETTER})(?!(?:{PARTICLES})(?!{_LETTER})){_LETTER}(?:{_LETTER}|['’](?=\p{{Lu}}))*"
#: Phone numbers: North American, international, with a bracketed area code, in pairs, national, in groups.
PHONES = (r"(?:\+?1[ .-]?)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-]?)[2-9][0-9]{2}[ .-]?[0-9]{4}",
          r"(?:\+|00)[1-9](?:(?:[ ./-]| ?\(|\)[ -]?)?[0-9]){6,14}",
          r"\(0[0-9]{1,4}\)[ .-]?[0-9](?:[ .-]?[0-9]){4,8}",
          r"0[1-9](?:[ .-]?[0-9]{2}){4}",
          r"0[1-9][0-9]{1,3}[ /-]?[0-9]{6,8}",
          r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}")
#: Card numbers of 16, 15, 14 and 19 digits.
CARDS = (r"(?:[0-9]{4}[ -]?){3}[0-9]{4}", r"[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}", r"3[0689][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{4}", r"(?:5[0678]|6[237])[0-9]{17}")
#: Kinds of personal data, in the order in which their patterns are tried.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": rf"(?<![0-9+])(?:{'|'.join(CARDS)})(?![0-9])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9])(?!\.[0-9])",
    "phone": rf"(?<![0-9])(?:{'|'.join(f'{p}(?![0-9])' for p in PHONES)})",
    "name": rf"(?<!{_LETTER}){_TITLES}{_NAME}(?: {_NAME}){{0,3}}",
}
ANY = "|".join(PATTERNS.values())
#: The part of a phone number that stays: the country's code, or the zero before an area code.
PREFIX = r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|\(?0)"


def _classes() -> tuple[str, ...]:
    """Characters that may stand for each other: common ones, then the other
    letters of each alphabet that has capitals."""
    small = ("aeiou", "bcdfghjklmnpqrstvwxyz", "äöüáéíóúàèêçâîôûëïìòùãõåøæœ", "ñßłśšžźżćčďđğňńřşșťțľ", "аеиоуыэюяёіїє", "бвгджзклмнпрстфхцчшщй",
             "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ")
    common = ("0123456789", *small, *("".join(c.upper() for c in s if len(c.upper()) == 1) for s in small))
    rest: dict[tuple[str, str], str] = {}
    for c in map(chr, (*range(0xC0, 0x590), *range(0x1E00, 0x2000))):
        if (case := unicodedata.category(c)) in ("Lu", "Ll") and not any(c in s for s in common):
            key = unicodedata.name(c).split()[0], case
            rest[key] = rest.get(key, "") + c
    return (*common, *rest.values())


CLASSES = _classes()
CHARACTERS = "".join(CLASSES)
#: For each character, where its class begins and how large it is, in four digits each.
PLACES = "".join(f"{CHARACTERS.index(c[0]):04d}{len(c):04d}" * len(c) for c in CLASSES)
#: Common given names by gender; a name is exchanged for another of its row.
GIVEN_NAMES = ("James John Robert Michael William David Thomas Peter Paul Hans Klaus Jean Pierre Luis Carlos Juan".split(),
               "Mary Patricia Linda Anna Maria Susan Sarah Laura Julia Petra Sabine Marie Claire Carmen Lucia Elena".split(),
               "Иван Пётр Сергей Алексей Дмитрий Николай".split(), "Анна Мария Ольга Елена Наталья Татьяна".split())
ROUNDS = 4


def _number(key: str, *parts: Column) -> Column:
    """A keyed number below 2**32 that follows from the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 8), 16, 10).cast("long")


def _moved(c: Column, by: Column) -> Column:
    """The character ``by`` places further in its class; others stay."""
    at = F.instr(F.lit(CHARACTERS), c)
    begin, size = (F.substring(F.lit(PLACES), at * 8 - k, F.lit(4)).cast("int") for k in (7, 3))
    return F.when(at > 0, F.substring(F.lit(CHARACTERS), (begin + (at - 1 - begin + by) % size + 1).cast("int"), F.lit(1))).otherwise(c)


def _permuted(chars: Column, key: str, move=_moved) -> Column:
    """Keyed permutation of an array: its even and odd places take turns in being
    moved by amounts that follow from the other half (a Feistel network)."""
    def turn(now: Column, r: Column) -> Column:
        other = F.array_join(F.filter(now, lambda _, i: i % 2 != r % 2), ",")
        return F.transform(now, lambda c, i: F.when(i % 2 == r % 2, move(c, _number(key, r.cast("string"), i.cast("string"), other))).otherwise(c))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), chars, turn)


def _scrambled(value: Column, key: str) -> Column:
    return F.array_join(_permuted(F.split(value, ""), key), "")


def _replaced(text: Column, pattern: str | Column, new) -> Column:
    """The text with ``new`` of every match in place of the match."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.zip_with(gaps, F.transform(found, new), lambda g, s: F.concat(g, F.coalesce(s, F.lit("")))), "")


def _laid(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn; what separates them stays."""
    return F.aggregate(F.split(value, ""), F.struct(F.lit(0).alias("k"), F.lit("").alias("out"), digits.alias("d")),
                       lambda s, c: F.when(c.rlike("[0-9]"), F.struct((s["k"] + 1).alias("k"), F.concat(s["out"], s["d"][s["k"]]).alias("out"), s["d"].alias("d")))
                       .otherwise(F.struct(s["k"].alias("k"), F.concat(s["out"], c).alias("out"), s["d"].alias("d"))), lambda s: s["out"])


def _octet(c: Column, by: Column) -> Column:
    """Another octet of as many digits."""
    n = c.cast("int")
    low = F.when(n < 10, 0).when(n < 100, 10).otherwise(100)
    size = F.when(n < 10, 10).when(n < 100, 90).otherwise(156)
    return (low + (n - low + by) % size).cast("string")


def _check_sum(digits: Column) -> Column:
    """Sum of a card number's digits by Luhn's rule, without the last."""
    n = F.size(digits) - 1
    doubled = F.transform(F.slice(digits, 1, n), lambda d, i: F.when((n - i) % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d)


def _card(value: Column, key: str) -> Column:
    """A card number that is valid if, and only if, the original is."""
    def made(pair: Column) -> Column:
        old, new = pair["old"], pair["new"]
        last = F.pmod(F.element_at(old, -1).cast("int") + _check_sum(old) - _check_sum(F.array_append(new, F.lit("0"))), F.lit(10)).cast("string")
        return F.array_append(new, last)

    old = F.split(F.regexp_replace(value, "[ -]", ""), "")
    pair = F.array(F.struct(old.alias("old"), _permuted(F.slice(old, 1, F.size(old) - 1), key).alias("new")))
    return _laid(value, F.element_at(F.transform(pair, made), 1))


def _phone(value: Column, key: str) -> Column:
    """Prefix kept, the other digits permuted; the same number gets the same
    digits however it is grouped."""
    rest = F.regexp_replace(value, PREFIX, "")
    return F.concat(F.regexp_extract(value, PREFIX, 0), _laid(rest, _permuted(F.split(F.regexp_replace(rest, "[^0-9]", ""), ""), key)))


def _name(value: Column, key: str) -> Column:
    """Title kept, a known given name exchanged within its gender, others permuted."""
    def word(w: Column) -> Column:
        once = _scrambled(w, key)
        known = [n for names in GIVEN_NAMES for n in names]
        out = F.when(once.isin(known), _scrambled(once, key)).otherwise(once)  # stay clear of the names below
        for names in GIVEN_NAMES:
            shift = 1 + int(hashlib.sha256(f"{key}|{names[0]}".encode()).hexdigest(), 16) % (len(names) - 1)
            turned = names[shift:] + names[:shift]
            at = F.array_position(F.array(*map(F.lit, names)), w)
            out = F.when(at > 0, F.element_at(F.array(*map(F.lit, turned)), F.greatest(at, F.lit(1)).cast("int"))).otherwise(out)
        return out

    return F.concat(F.regexp_extract(value, f"^{_TITLES}", 0), _replaced(F.regexp_replace(value, f"^{_TITLES}", ""), _NAME_PART, word))


def surrogate(value: Column, key: str) -> Column:
    """The replacement of one piece of personal data."""
    def is_(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    ending = F.regexp_extract(value, r"\.[A-Za-z0-9-]+$", 0)
    return (F.when(value.contains("@"), F.concat(_scrambled(F.regexp_replace(value, r"\.[A-Za-z0-9-]+$", ""), key), ending))
            .when(~value.rlike("[0-9]"), _name(value, key))
            .when(is_("card"), _card(value, key))
            .when(is_("ip"), F.array_join(_permuted(F.split(value, r"\."), key, _octet), "."))
            .when(is_("account"), F.concat(F.substring(value, 1, 2), _scrambled(F.regexp_replace(value, "^..", ""), key)))
            .otherwise(_phone(value, key)))


def _with_mentions(text: Column) -> Column:
    """The pattern of all personal data in a text, with the words of its names."""
    named = F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0))
    words = F.flatten(F.transform(named, lambda v: F.regexp_extract_all(F.regexp_replace(v, f"^{_TITLES}", ""), F.lit(_NAME_PART), F.lit(0))))
    words = F.array_distinct(F.filter(words, lambda w: w.rlike(r"^\p{Lu}.")))
    return F.when(F.size(words) > 0, F.concat(F.lit(f"{ANY}|(?<!{_LETTER})(?:"), F.array_join(words, "|"), F.lit(f")(?!{_LETTER})"))).otherwise(ANY)


def without_personal_data(text: Column, key: str) -> Column:
    """The text with every piece of personal data replaced; null stays null."""
    def new(v: Column) -> Column:
        return surrogate(v, key)

    # Few texts hold a digit, an @ or a title, and the full pattern is slow.
    titled = F.lit(False)
    for title in TITLES:
        titled = titled | text.contains(f"{title} ") | text.contains(f"{title}. ")
    mentions = F.element_at(F.transform(F.array(_with_mentions(text)), lambda pattern: _replaced(text, pattern, new)), 1)
    return (F.when(titled & text.rlike(PATTERNS["name"]), mentions)
            .when(text.rlike("[0-9@]") & text.rlike(ANY), _replaced(text, ANY, new)).otherwise(text))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; all other columns stay, but a column
    ``n_chars`` follows the new length.  Rows are handled one by one, so repeated
    rows and null ids stay as they are."""
    new = docs.withColumn("text", without_personal_data(F.col("text"), key))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new = new.withColumn("n_chars", F.when(F.col("n_chars").isNotNull() & F.col("text").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return new


def surrogate_documents(spark: SparkSession, folder: str, key: str = "documents") -> DataFrame:
    """Every document's id and text with surrogates for personal data."""
    return replace_personal_data(read_table(spark, folder, "documents"), key).select("doc_id", "text")
