"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each value found is permuted within its own format by a keyed Feistel network:
letters stay letters, digits digits, separators where they are, card and account numbers
keep valid check digits, dates stay dates.  The permutation is one to one, so equal values
get equal pseudonyms in all documents and different ones never meet.  Only column
functions are used.

Dates have the year or the day first.  Dates that only fit the month first stay: no
permutation would keep them apart from those with the day first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What may be a personal value, the first pattern that fits deciding its kind.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+",
    "date": r"(?<![\d./-])(?:19|20)\d\d([-/.])(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])(?![\d/-])",
    "day first": r"(?<![\d./-])(?:0[1-9]|[12]\d|3[01])([-/.])(?:0[1-9]|1[0-2])\1(?:19|20)\d\d(?![\d/-])",
    "account": r"(?<![\w-])[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]*\d)[A-Z\d]{4}){1,6}(?: (?=[A-Z]*\d)[A-Z\d]{1,3})?)(?![\w-])",
    "address": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?![\w-])",
    "foreign phone": r"(?<![\w+])\+(?=(?:[ .()-]{0,2}\d){8,15}(?!\d))[1-9](?:\d{7,14}|\d{0,2}(?:[ .-]\(?\d{1,5}\)?){2,5})(?![\w-])",
    "national id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
ANY = "|".join(
    p.replace("([-/.])", f"(?<separator{i}>[-/.])").replace(r"\1", rf"\k<separator{i}>") for i, p in enumerate(PATTERNS.values()))

FIRST_DAY = "1900-01-01"
#: Days from 1900 to 2099 as a product of two numbers, one for each half of the network.
DAYS = (17, 4297)


def _noise(key: str, step: Column, other: Column) -> Column:
    """64 hex digits that follow from the key, the round and the half that stays."""
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), other.cast("string")), 256)


def _network(left: Column, right: Column, change) -> Column:
    """``ROUNDS`` Feistel rounds: ``change(half, other, round)`` alters one half by the other."""
    def step(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, change(state["left"], state["right"], i, 0)).otherwise(state["left"]).alias("left"),
            F.when(even, state["right"]).otherwise(change(state["right"], state["left"], i, 1)).alias("right"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("left"), right.alias("right")), step)


def permute_text(value: Column, key: str) -> Column:
    """Permute the ASCII letters and digits of a text among texts of the same pattern."""
    def change(half: Column, other: Column, i: Column, _: int) -> Column:
        noise = _noise(key, i, other)

        def shift(char: Column, at: Column) -> Column:
            by = F.conv(F.substring(noise, at * 4 % 60 + 1, F.lit(4)), 16, 10).cast("int") + F.floor(at / 15).cast("int")

            def within(first: str, size: int) -> Column:
                return F.char(F.ascii(F.lit(first)) + (F.ascii(char) - F.ascii(F.lit(first)) + by) % size)

            return (
                F.when(char.between("0", "9"), within("0", 10)).when(char.between("a", "z"), within("a", 26))
                .when(char.between("A", "Z"), within("A", 26)).otherwise(char))

        return F.array_join(F.transform(F.split(half, ""), shift), "")

    half = F.floor(F.length(value) / 2).cast("int")
    done = _network(F.substring(value, F.lit(1), half), F.substring(value, half + 1, F.length(value)), change)
    return F.concat(done["left"], done["right"])


def permute_number(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute the numbers from 0 to the product of ``sizes``."""
    def change(half: Column, other: Column, i: Column, side: int) -> Column:
        return (half + F.conv(F.substring(_noise(key, i, other), 1, 12), 16, 10).cast("long")) % sizes[side]

    done = _network(F.floor(value / sizes[1]).cast("long"), (value % sizes[1]).cast("long"), change)
    return done["left"] * sizes[1] + done["right"]


def check_digits(country: Column, account: Column) -> Column:
    """The two check digits of an international account number, letters counting from A = 10."""
    def add(total: Column, char: Column) -> Column:
        return F.when(char.between("0", "9"), total * 10 + char.cast("int")).when(
            char.between("A", "Z"), total * 100 + F.ascii(char) - 55).otherwise(total) % 97

    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), add)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value that ``ANY`` found; numbers and dates that are not valid stay."""
    digits = F.regexp_replace(value, r"\D", "")
    is_a = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}

    def date(form: str, separator_at: int) -> Column:
        day = F.try_to_timestamp(F.regexp_replace(value, "[/.]", "-"), F.lit(form)).cast("date")
        moved = permute_number(F.datediff(day, F.lit(FIRST_DAY).cast("date")), DAYS, key)
        new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")), form)
        return F.coalesce(F.regexp_replace(new, "-", F.substring(value, separator_at, 1)), value)

    country, account = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    other_account = permute_text(account, key)
    known_account = F.when(F.substring(value, 3, 2) == check_digits(country, account), F.concat(country, check_digits(country, other_account), other_account))

    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part.cast("long"))
    other = permute_number(number, (65536, 65536), key)
    address = F.concat_ws(".", *[F.floor(other / 256 ** k).cast("long") % 256 for k in (3, 2, 1, 0)])

    card = permute_text(F.substring(value, F.lit(1), F.length(value) - 1), key)
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(F.regexp_replace(card, r"\D", ""), d.cast("string"))))[0]

    at = F.instr(value, "@")
    email = F.concat(permute_text(F.substring(value, F.lit(1), at - 1), key), F.substring(value, at, F.length(value)))
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    phone = F.concat(code, permute_text(F.substring(value, F.length(code) + 1, F.length(value)), key))
    return (
        F.when(is_a["email"], email)
        .when(is_a["date"], date("yyyy-MM-dd", 5))
        .when(is_a["day first"], date("dd-MM-yyyy", 3))
        .when(is_a["account"], F.coalesce(known_account, value))
        .when(is_a["address"], address)
        .when(is_a["phone"] | is_a["foreign phone"], phone)
        .when(is_a["national id"], permute_text(value, key))
        .when(F.call_function("luhn_check", digits), F.concat(card, check.cast("string")))
        .otherwise(value))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and the number of replaced values in ``n_replaced``.

    Null texts stay null.  Texts without personal values stay as they are.  A column
    ``n_replaced`` that is already there is an error.
    """
    if "n_replaced" in docs.columns:
        raise ValueError("the documents already have a column n_replaced")
    source = F.col(text)
    found = F.when(source.rlike("[0-9@]"), F.regexp_extract_all(source, F.lit(ANY), F.lit(0)))
    rows = docs.withColumn("__found", F.coalesce(found, F.array().cast("array<string>")))
    rows = rows.withColumn("__new", F.transform("__found", lambda value: pseudonym(value, key)))
    changed = F.size(F.filter(F.zip_with("__found", "__new", lambda a, b: a != b), lambda x: x))
    between = F.split(source, ANY, -1)
    woven = F.array_join(F.flatten(F.zip_with(
        between, F.concat("__new", F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")
    return rows.withColumn("n_replaced", changed.cast("long")).withColumn(
        text, F.when(F.col("n_replaced") > 0, woven).otherwise(source)).drop("__found", "__new")
