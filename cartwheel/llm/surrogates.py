"""Replace private data in texts by surrogates of the same kind, with Spark's own functions only.

Found are e-mail addresses, phone, payment card and social security numbers, IPv4 addresses, access
keys, tokens and passwords, and people's names after a title.  Where a text gives a person's given and
family name after a title, the same full name is also found elsewhere in that text without one.

A surrogate is a keyed permutation of the original's characters: digits become digits, letters become
letters of the same script and case, vowels in names stay vowels, and everything else (separators,
country code, card network, title, endings of names) is kept.  So it keeps the type, the format and the
marks of gender.  Names change word by word, so a person named in full and later by family name stays one.

Since every step can be undone with the key, two different originals can never share a surrogate, and
the same original has the same surrogate in all documents: no table of replacements is needed.
Addresses are compared in lower case, phone and card numbers by their digits.
``surrogate_collisions`` checks this on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Titles before a name, by the gender they mark.
MALE_TITLES = ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Господин", "Г-н"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа", "Г-жа"]

#: How access keys and tokens start that are known by their form.
_KEY_START = r"(?:AKIA(?=[0-9A-Z]{16}(?![0-9A-Za-z]))|gh[pousr]_(?=[0-9A-Za-z]{36}(?![0-9A-Za-z])))"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_TITLES = "|".join(MALE_TITLES + FEMALE_TITLES)
_SECRET_NAME = r"(?:(?i:password|passwd|api_?key)|secret|token|SECRET|TOKEN)\s{0,2}[=:]\s{0,2}[\"']?"

#: How each kind of private data looks.  Where two start at the same place, the first is taken.
#: An address is not looked for again within a run of words and marks that was searched from its start,
#: unless another value (which ends at \G) took that start.
PATTERNS = {
    "secret": rf"(?:{_KEY_START}[0-9A-Za-z]++|{_SECRET_NAME}[\w+/=-]{{8,}})",
    "email": r"(?:(?<![\p{L}\d_][.%+-])|(?<=\G[.%+-]))[\p{L}\d_][\p{L}\d._%+-]*+@[\p{L}\d-]++(?:\.[\p{L}\d-]++)+",
    "name": rf"(?:{_TITLES})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+){{0,2}}",
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "card": r"(?<![\d+])\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}"
             r"|(?<!\d)(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
             r"|(?<![\d.])[2-9]\d{2}[2-9]\d{6}(?!\.\d))(?!\d)",
}
#: A given name and one or two more names.
_FULL_NAME = r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+){1,2}"

#: Any of them; none starts within a word, which is checked first because most of a text is words.
ANY_PATTERN = rf"(?<![\p{{L}}\d])(?:{'|'.join(PATTERNS.values())})"

_DIGITS = ["0123456789"]
_HEX = ["0123456789", "abcdef"]
_CODE = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_SPOKEN = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäãåèéêëìíîïòóôöõùúûü", "çñß",
           "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщъь"]
_LETTERS = _SPOKEN + [alphabet.replace("ß", "").upper() for alphabet in _SPOKEN]

_ROUNDS = 4


def replace_private_data(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``documents`` with private data in ``text_column`` replaced; all other columns as they are.

    Null, empty and clean texts stay as they are.  Whoever knows ``key`` can undo the replacement.
    """
    text = F.col(text_column)
    found, pattern = _unused(documents, "found"), _unused(documents, "pattern")
    searched = _with_values(documents, text, found, pattern)
    rebuilt = F.array_join(F.flatten(F.zip_with(
        F.split(text, F.col(pattern), -1), F.transform(found, lambda value: surrogate(value, key)),
        lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")
    return searched.withColumn(text_column, F.when(F.size(found) > 0, rebuilt).otherwise(text)).drop(found, pattern)


def private_values(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Every value found, as often as it occurs: kind, value and surrogate."""
    texts = documents.select(F.col(text_column).alias("text"))
    return (_with_values(texts, F.col("text"), "found", "pattern").select(F.explode("found").alias("value"))
            .select(kind_of(F.col("value")).alias("kind"), "value",
                    surrogate(F.col("value"), key).alias("surrogate")))


def _unused(rows: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def _with_values(rows: DataFrame, text: Column, found: str, pattern: str) -> DataFrame:
    """``rows`` with all private values of the text, in order, and the pattern that finds them there."""
    first = rows.withColumn(found, F.regexp_extract_all(text, F.lit(ANY_PATTERN), F.lit(0)))
    full_names = F.array_distinct(F.filter(
        F.transform(found, lambda value: F.regexp_extract(value, rf"^(?:{_TITLES})\.? ({_FULL_NAME})$", 1)),
        lambda name: name != ""))
    named = F.concat(F.lit(rf"{ANY_PATTERN}|(?<![\p{{L}}\d])(?=\p{{Lu}})(?:"), F.array_join(full_names, "|"),
                     F.lit(r")(?![\p{L}\d])"))
    second = first.withColumn(pattern, F.when(F.size(full_names) > 0, named).otherwise(F.lit(ANY_PATTERN)))
    return second.withColumn(found, F.when(F.col(pattern) == ANY_PATTERN, F.col(found))
                             .otherwise(F.regexp_extract_all(text, F.col(pattern), F.lit(0))))


def surrogate_collisions(values: DataFrame) -> DataFrame:
    """Surrogates that stand for different originals; there should be none.

    ``values`` comes from ``private_values``.
    """
    same = F.when(F.col("kind") == "email", F.lower("value")).otherwise(F.col("value"))
    return (values.select("kind", "surrogate", same.alias("value")).distinct()
            .groupBy("kind", "surrogate").count().where("count > 1"))


def kind_of(value: Column) -> Column:
    """The kind of private data that a found value is: the first whose pattern it matches whole.

    A full name without a title is a name too.
    """
    kind = F.when(value.rlike(f"^{_FULL_NAME}$"), F.lit("name"))
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def surrogate(value: Column, key: str) -> Column:
    """The replacement of one found value."""
    kind = kind_of(value)
    digits = F.regexp_replace(value, r"\D", "")
    return (F.when(kind == "email", _email(F.lower(value), key))
            .when(kind == "ip", _ip(value, key))
            .when(kind == "card", _card(value, digits, key))
            .when(kind == "ssn", _refill(value, permute(digits, key, "ssn", _DIGITS)))
            .when(kind == "phone", _phone(value, digits, key))
            .when(kind == "name", _name(value, key))
            .otherwise(_secret(value, key)))


def permute(value: Column, key: str, use: str | Column, alphabets: list[str]) -> Column:
    """A keyed permutation of all strings in which each character keeps its alphabet.

    A Feistel network: by turns, one half's characters move on in their alphabets by amounts that
    depend on the other half, the key and ``use``.  Characters of no alphabet stay.
    """
    use = F.lit(use) if isinstance(use, str) else use
    half = F.floor(F.length(value) / 2).cast("int")

    def moved(text: Column, amounts: Column) -> Column:
        def one(place: Column) -> Column:
            char = F.substring(text, place, F.lit(1))
            amount = F.conv(F.substring(amounts, F.pmod(place, F.lit(15)) * 4 + 1, F.lit(4)), 16, 10)
            result = char
            for alphabet in alphabets:
                at = F.instr(F.lit(alphabet), char)
                to = F.pmod(at - 1 + amount.cast("int"), F.lit(len(alphabet))) + 1
                result = F.when(at > 0, F.substring(F.lit(alphabet), to, F.lit(1))).otherwise(result)
            return result
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
        return F.coalesce(F.array_join(F.transform(places, one), ""), F.lit(""))

    def turn(halves: Column, number: Column) -> Column:
        amounts = F.sha2(F.concat_ws("\n", F.lit(key), use, number.cast("string"), halves.b), 256)
        return F.struct(halves.b.alias("a"), moved(halves.a, amounts).alias("b"))

    start = F.struct(F.substring(value, F.lit(1), half).alias("a"),
                     F.substring(value, half + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, turn,
                       lambda halves: F.concat(halves.a, halves.b))


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    def one(place: Column) -> Column:
        char = F.substring(form, place, F.lit(1))
        number = F.length(F.regexp_replace(F.substring(form, F.lit(1), place), r"\D", ""))
        return F.when(char.rlike(r"\d"), F.substring(digits, number, F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), one), "")


def _email(value: Column, key: str) -> Column:
    user, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    top = F.substring_index(domain, ".", -1)
    host = F.substring(domain, F.lit(1), F.length(domain) - F.length(top) - 1)
    letters = _CODE[:2] + _LETTERS[2:6]
    return F.concat(permute(user, key, domain, letters), F.lit("@"),
                    permute(host, key, "host", letters), F.lit("."), top)


def _phone(value: Column, digits: Column, key: str) -> Column:
    """The last ten digits change; the country code before them stays."""
    own = F.least(F.length(digits), F.lit(10))
    country = F.substring(digits, F.lit(1), F.length(digits) - own)
    national = F.substring(digits, F.length(digits) - own + 1, own)
    return _refill(value, F.concat(country, permute(national, key, "phone", _DIGITS)))


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number, modulo 10; 0 for a valid one.  Every second digit from the right is doubled."""
    def weighed(char: Column, place: Column) -> Column:
        doubled = char.cast("int") * F.when(place % 2 == F.length(digits) % 2, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    return F.pmod(F.aggregate(F.transform(F.split(digits, ""), weighed), F.lit(0),
                              lambda total, n: total + F.coalesce(n, F.lit(0))), F.lit(10))


def _card(value: Column, digits: Column, key: str) -> Column:
    """The network's first digit stays, and a valid number gives a valid one.

    The last digit is set so that the check sum stays what it was.
    """
    body = F.concat(F.substring(digits, 1, 1), permute(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card", _DIGITS))
    last = F.pmod(luhn_sum(digits) - luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return _refill(value, F.concat(body, last))


def _ip(value: Column, key: str) -> Column:
    """A permutation of all 32-bit addresses, so that each part stays within 0 to 255."""
    part = F.split(value, r"\.")

    def turn(halves: Column, number: Column) -> Column:
        amount = F.sha2(F.concat_ws("\n", F.lit(key), F.lit("ip"), number.cast("string"),
                                    halves.b.cast("string")), 256)
        moved = F.pmod(halves.a + F.conv(F.substring(amount, 1, 4), 16, 10).cast("int"), F.lit(65536))
        return F.struct(halves.b.alias("a"), moved.alias("b"))

    start = F.struct((part[0].cast("int") * 256 + part[1].cast("int")).alias("a"),
                     (part[2].cast("int") * 256 + part[3].cast("int")).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, turn, lambda h: F.concat_ws(
        ".", *((F.shiftright(x, 8) if high else x.bitwiseAND(F.lit(255))).cast("string")
               for x in (h.a, h.b) for high in (True, False))))


def _name(value: Column, key: str) -> Column:
    """Title and each name's last letter stay, as they tell the gender; every name changes by itself."""
    title = F.regexp_extract(value, rf"^(?:{_TITLES})\.? ", 0)
    names = F.split(F.substring(value, F.length(title) + 1, F.length(value)), " ")

    def one(name: Column) -> Column:
        changing = F.length(name) - 1
        return F.concat(permute(F.substring(name, F.lit(1), changing), key, "name", _LETTERS),
                        F.substring(name, changing + 1, F.lit(1)))
    return F.concat(title, F.array_join(F.transform(names, one), " "))


def _secret(value: Column, key: str) -> Column:
    """The name before a password or token stays, and so does an access key's prefix."""
    name = F.regexp_extract(value, rf"^(?:{_KEY_START}|{_SECRET_NAME})", 0)
    own = F.substring(value, F.length(name) + 1, F.length(value))
    return F.concat(name, F.when(own.rlike("^[0-9a-f]+$"), permute(own, key, "secret", _HEX))
                    .otherwise(permute(own, key, "secret", _CODE)))
