"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same form.

Numbers pass a Feistel network: two halves are changed in turn by a keyed hash of the other, modulo their
sizes.  That permutes all values of a form, so equal values get equal pseudonyms in every document, different
values different ones, and check digits are computed anew.  Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Countries with bank account numbers (IBAN), by the length that all of a country's numbers have.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items())
# Phone numbers end where no digit follows.  Countries whose numbers all have one length come first, by their
# digits behind the country code, so that a number behind the phone number isn't taken for a part of it.
_END = r"(?![\w]|[.-][0-9])"
_GROUPED_CARDS = r"[0-9]{4}(?:[ -][0-9]{4}){3,}"
# No card number starts like a year.
YEAR = "^(?:19|20)"
_DIGIT = rf"(?:(?! {_GROUPED_CARDS})[ .()/-]{{0,2}}[0-9])"
PHONE_DIGITS = {8: "45|47|65|852", 9: "27|31|33|34|41|48|61|351|380|420", 10: "1|7|44|52|57|90|91|92"}
_PHONES = "|".join([
    *(rf"\+(?:{codes})(?:[ .-]?\(0\))?{_DIGIT}{{{digits}}}{_END}" for digits, codes in PHONE_DIGITS.items()),
    rf"\+[0-9]{_DIGIT}{{7,14}}{_END}",
    rf"\([0-9]{{3}}\)[ .-]?[0-9]{{3}}[ .-]?[0-9]{{4}}{_END}",
    *(rf"\([0-9]{{{n}}}\)(?=[ .-]?(?:[0-9]{{6}}|[0-9]{{2,5}}[ .-][0-9]{{2}})){_DIGIT}{{{8 - n},{15 - n}}}{_END}" for n in range(2, 6)),
    rf"(?<![0-9]{{2}}[.-])[0-9]{{3}}[ .-][0-9]{{3}}[ .-][0-9]{{4}}{_END}",
])
# Forms that may hold personal data; each match is validated before it is replaced.
FORMS = {
    # The possessive group is matched in a loop; a plain one recurses, which a domain of many parts would not survive.
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}+|[0-9A-F]{32,128}+)(?![0-9A-Za-z])",
    "bank account": rf"(?<![0-9A-Za-z])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNTS})(?![0-9A-Za-z])",
    "address": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9])",
    "date": r"(?<![\w./-])(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![\w]|[./-][0-9])",
    "phone": rf"(?<![\w+])(?:{_PHONES})",
    "grouped cards": rf"(?<![\w.-]){_GROUPED_CARDS}{_END}",
    "card": rf"(?<![\w.-])(?:[0-9]{{13,19}}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}}){_END}",
}
# Longer forms come first where two could start at one place.
PATTERN = "|".join(f"(?:{FORMS[name]})" for name in ("email", "secret", "bank account", "address", "date", "grouped cards", "card", "phone"))
# Dates move within their span of 28 years from 1901 to 2096; each has 10,227 days, 21 times 487.
FIRST_YEAR, SPAN_YEARS, SPAN_DAYS = 1901, 28, (21, 487)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, form: Column) -> Column:
    """Permute the pairs of numbers below the two sizes; a struct with ``left`` and ``right``."""
    def keyed(turn: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), form, turn, other).cast("binary"), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(state: Column, number: Column) -> Column:
        a, b = state["left"], state["right"]
        even = number % 2 == 0
        return F.struct(
            F.when(even, (a + keyed(number, b) % left_size) % left_size).otherwise(a).alias("left"),
            F.when(even, b).otherwise((b + keyed(number, a) % right_size) % right_size).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, key: str, form: str) -> Column:
    """A string of 2 to 34 digits as another of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    left, right = F.substr(digits, F.lit(1), half), F.substr(digits, half + 1)
    sizes = [F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, rest)]
    moved = feistel(left, right, *sizes, key, F.concat(F.lit(form), F.length(digits)))
    return let(moved, lambda m: F.concat(F.lpad(m["left"].cast("string"), half, "0"), F.lpad(m["right"].cast("string"), rest, "0")))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def refill(value: Column, new_digits: Column) -> Column:
    """``value`` with its digits replaced in order, and everything else in place."""
    def place(at: Column, digits: Column) -> Column:
        char = F.substr(value, at, F.lit(1))
        return F.when(char.rlike("[0-9]"), F.substr(digits, F.length(digits_of(F.substr(value, F.lit(1), at))), F.lit(1))).otherwise(char)

    return let(new_digits, lambda digits: F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(value)), lambda at: place(at, digits)), ""))


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number that ends in its check digit."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - at, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(at % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def account_rest(country_and_check: Column, account: Column) -> Column:
    """Remainder by 97 of an account number with its country and check digits moved behind it, letters counting
    from 10; 1 for a valid one."""
    def add(rest: Column, char: Column) -> Column:
        letter = char.rlike("[A-Z]")
        return F.when(letter, rest * 100 + F.ascii(char) - 55).otherwise(rest * 10 + char.cast("int")) % 97

    return F.aggregate(F.split(F.concat(account, country_and_check), ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(add(r, c)))


def _card(value: Column, key: str) -> Column:
    def checked(payload: Column) -> Column:
        check = (10 - luhn_sum(F.concat(payload, F.lit("0"))) % 10) % 10
        return refill(value, F.concat(payload, check.cast("string")))

    return let(digits_of(value), lambda digits: let(
        permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card"), checked))


def _grouped_cards(value: Column, key: str) -> Column:
    """Groups of four digits with a pseudonym for every four in a row that are a valid card, and their number."""
    def add(state: Column, group: Column) -> Column:
        def tested(held: Column) -> Column:
            before = F.length(held) - F.length(group) - 15
            card = F.substr(held, before + 1)
            valid = (before >= 0) & ~card.rlike(YEAR) & (luhn_sum(digits_of(card)) % 10 == 0)
            return F.when(valid, F.struct(
                F.concat(state["text"], F.substr(held, F.lit(1), before), _card(card, key)).alias("text"),
                F.lit("").alias("held"), (state["n"] + 1).alias("n"),
            )).otherwise(F.struct(state["text"].alias("text"), held.alias("held"), state["n"].alias("n")))

        return let(F.concat(state["held"], group), tested)

    start = F.struct(F.lit("").alias("text"), F.lit("").alias("held"), F.lit(0).alias("n"))
    return F.aggregate(F.split(value, "(?<=[ -])"), start, add, lambda s: F.struct(
        F.concat(s["text"], s["held"]).alias("text"), s["n"].alias("n")))


def _account(value: Column, key: str) -> Column:
    country, account = F.substring(value, 1, 2), F.substr(value, F.lit(5))

    def checked(moved: Column) -> Column:
        check = 98 - account_rest(F.concat(country, F.lit("00")), F.replace(moved, F.lit(" "), F.lit("")))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), moved)

    return let(refill(account, let(digits_of(account), lambda digits: permute_digits(digits, key, "account"))), checked)


def _network_address(value: Column, key: str) -> Column:
    size = F.lit(65536)
    bytes_of = lambda half: (F.floor(half / 256).cast("string"), (half % 256).cast("string"))
    moved = let(F.split(value, r"\.").cast("array<int>"), lambda parts: feistel(
        parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size, key, F.lit("address")))
    return let(moved, lambda halves: F.concat_ws(".", *bytes_of(halves["left"]), *bytes_of(halves["right"])))


def _date(value: Column, key: str) -> Column:
    """A date in its written order and with its separators; the match itself if there is no such date."""
    parts, mark = F.split(value, "[-/.]"), F.regexp_extract(value, "[-/.]", 0)
    year_first = F.length(parts[0]) == 4
    day_first = ~year_first & (parts[1].cast("int") <= 12)
    year, month, day = (
        F.when(year_first, parts[at]).when(day_first, parts[between]).otherwise(parts[other])
        for at, between, other in ((0, 2, 2), (1, 1, 0), (2, 0, 1))
    )
    date = F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd")

    def moved(date: Column) -> Column:
        first = (FIRST_YEAR + F.floor((F.year(date) - FIRST_YEAR) / SPAN_YEARS) * SPAN_YEARS).cast("int")
        start = F.make_date(first, F.lit(1), F.lit(1))
        place = F.datediff(date, start)
        pair = feistel(F.floor(place / SPAN_DAYS[1]), place % SPAN_DAYS[1], *map(F.lit, SPAN_DAYS), key, F.concat(F.lit("date"), first))
        return let(pair, lambda p: F.date_add(start, (p["left"] * SPAN_DAYS[1] + p["right"]).cast("int")))

    def written(new: Column) -> Column:
        year, month, day = (F.date_format(new, part) for part in ("yyyy", "MM", "dd"))
        return (
            F.when(year_first, F.concat(year, mark, month, mark, day)).when(day_first, F.concat(day, mark, month, mark, year))
            .otherwise(F.concat(month, mark, day, mark, year))
        )

    last_year = FIRST_YEAR + 7 * SPAN_YEARS - 1
    return let(date, lambda d: F.when(F.year(d).between(FIRST_YEAR, last_year), let(moved(d), written)).otherwise(value))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PATTERN``, or the match itself if it isn't valid."""
    keyed = F.sha2(F.concat(F.lit(f"{key}|"), value).cast("binary"), 512)
    whole = lambda name: value.rlike(f"^(?:{FORMS[name]})$")
    return (
        F.when(value.contains("@"), F.concat(F.lit("user-"), F.substring(keyed, 1, 16), F.lit("@example.invalid")))
        .when(whole("secret"), F.when(value.rlike("[A-F]"), F.upper(F.substr(keyed, F.lit(1), F.length(value)))).otherwise(F.substr(keyed, F.lit(1), F.length(value))))
        .when(whole("bank account"), F.when(account_rest(F.substring(value, 1, 4), F.replace(F.substr(value, F.lit(5)), F.lit(" "), F.lit(""))) == 1, _account(value, key)).otherwise(value))
        .when(whole("address"), F.when(F.forall(F.split(value, r"\."), lambda p: p.cast("int") < 256), _network_address(value, key)).otherwise(value))
        .when(whole("date"), _date(value, key))
        .when(whole("card") & (luhn_sum(digits_of(value)) % 10 == 0), _card(value, key))
        .when(whole("phone"), refill(value, let(digits_of(value), lambda digits: permute_digits(digits, key, "phone"))))
        .otherwise(value)
    )


def pseudonyms(value: Column, key: str) -> Column:
    """``text``, one match of ``PATTERN`` with pseudonyms, and ``n``, their number."""
    return F.when(value.rlike(f"^{_GROUPED_CARDS}$"), _grouped_cards(value, key)).otherwise(
        let(pseudonym(value, key), lambda new: F.struct(new.alias("text"), (new != value).cast("int").alias("n"))))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their number in ``n_pseudonyms``.

    Replaced are mail addresses, hexadecimal secrets, bank accounts with right check digits (IBAN), network
    addresses, dates from 1901 to 2096, card numbers with a right check digit, and phone numbers.  Numbers
    that fail their check stay.  Phone numbers start with a country code or an area code in brackets, or are
    written 3-3-4; where a country's numbers vary in length, digits right behind one count as part of it as long
    as 15 are not exceeded.  A column ``n_pseudonyms`` that ``docs`` already has is replaced.

    A null text stays null with 0 pseudonyms; every row is handled on its own, so nothing is exchanged;
    repeated rows stay repeated and other columns stay as they are.
    """
    found_name, changed_name = (free_name(docs, name) for name in ("found", "changed"))
    text, found, changed = F.col("text"), F.col(found_name), F.col(changed_name)
    none, unchanged = F.array().cast("array<string>"), F.array().cast("array<struct<text:string,n:int>>")
    between = F.split(text, PATTERN, -1)
    rebuilt = F.zip_with(between, changed, lambda part, value: F.concat(part, F.coalesce(value["text"], F.lit(""))))
    return (
        docs.withColumn(found_name, F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))).otherwise(none))
        .withColumn(changed_name, F.when(F.size(found) > 0, F.transform(found, lambda value: pseudonyms(value, key))).otherwise(unchanged))
        .withColumn("n_pseudonyms", F.aggregate(changed, F.lit(0), lambda total, value: total + value["n"]))
        .withColumn("text", F.when(F.size(changed) > 0, F.array_join(rebuilt, "")).otherwise(text))
        .drop(found_name, changed_name)
    )


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores as no column of the table has."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
