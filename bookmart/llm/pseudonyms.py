"""Format-preserving pseudonyms for personal data, in DataFrame expressions only.

Card numbers, telephone numbers, identity numbers, IPv4 addresses, dates and
e-mail names are found, validated and replaced by another value of the same
format. The replacement is a keyed permutation (a Feistel network over the two
halves of the value), so one value has the same pseudonym in every document,
and different values never share one. A card number keeps a correct check
digit, an address stays an address and a date stays a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (319, 229)  # 319 * 229 days: 1900-01-01 to 2099-12-31

PHONE = r"(?:\+\d{1,3} )?\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w.-])(?:\+\d{1,3}[ -])?\d{3}-\d{3}-\d{4}(?![\w-])"
IDENTITY = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w/-]|\.\d)"
# A run of digit groups that may hold card numbers, an expiry date or a code; it ends before a value of another kind and
# before a group that is part of a word or decimal number. Runs and domains of any length are matched without going back.
GROUP = r"\d++(?!\w|\.\d|-(?!\d))"
CARD = rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){GROUP}(?:[ -](?!(?:{DATE})|(?:{PHONE})|(?:{IDENTITY})){GROUP})*+"
# The usual groupings of one card number, the most common first.
CARD_FORMS = (r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}", r"\d{4}([ -])\d{6}\1\d{4,5}", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{3}", r"\d{13,19}")
LONGEST_CARD, STRETCH = 23, 200  # characters of one card number, and of a run that are read at a time
EMAIL = r"(?<![\w.+-])[A-Za-z0-9][\w.+-]{0,63}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ANY = "|".join(f"(?:{p})" for p in (EMAIL, DATE, PHONE, IDENTITY, CARD, ADDRESS))


def _keyed(key: str, tweak: str, turn: Column, value: Column) -> Column:
    """A keyed 60-bit number for a value."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), turn.cast("string"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def permute_number(value: Column, high: int | Column, low: int | Column, key: str,
                   tweak: str) -> Column:
    """A keyed permutation of 0 .. high * low - 1: each half is shifted in turn by a hash of the other."""
    high, low = F.lit(high), F.lit(low)
    rest = F.pmod(value, low)
    start = F.struct(F.call_function("div", value - rest, low).alias("h"), rest.cast("bigint").alias("l"))

    def turn(s: Column, i: Column) -> Column:
        h, l = s["h"], s["l"]  # noqa: E741
        return F.when(i % 2 == 0, F.struct(F.pmod(h + _keyed(key, tweak, i, l), high).cast("bigint").alias("h"), l.alias("l"))
                      ).otherwise(F.struct(h.alias("h"), F.pmod(l + _keyed(key, tweak, i, h), low).cast("bigint").alias("l")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["h"] * low + s["l"])


def permute_digits(digits: Column, key: str, tweak: str) -> Column:
    """A keyed permutation of the digit strings of each length, up to 18 digits."""
    size = F.length(digits)
    low = F.floor(size / 2)
    high_values, low_values = (F.pow(F.lit(10.0), n).cast("bigint") for n in (size - low, low))
    number = permute_number(digits.cast("bigint"), high_values, low_values, key, tweak)
    return F.lpad(number.cast("string"), size, F.lit("0"))


def check_digit(payload: Column) -> Column:
    """The digit that makes a card number's weighted digit sum a multiple of ten."""
    tens = F.sequence(F.lit(0), F.lit(9))
    return F.filter(F.transform(tens, lambda d: d.cast("string")), lambda d: F.call_function("luhn_check", F.concat(payload, d)))[0]


def refill(pattern: Column, digits: Column) -> Column:
    """The pattern with its digits replaced, in order, by those given."""
    chars = F.split(pattern, "")

    def place(c: Column, i: Column) -> Column:
        seen = F.length(F.regexp_replace(F.array_join(F.slice(chars, F.lit(1), i + 1), ""), r"\D", ""))
        return F.when(c.rlike(r"\d"), digits.substr(seen, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(chars, place), "")


def permute_name(name: Column, key: str) -> Column:
    """A keyed permutation of the names with the same letters-and-digits shape: characters move within their class."""
    cut = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(name.substr(F.lit(1), cut).alias("a"), name.substr(cut + 1, F.length(name)).alias("b"))

    def moved(half: Column, other: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit("name"), i.cast("string"), other), 512)

        def shift(c: Column, at: Column) -> Column:
            step = F.conv(stream.substr(1 + 3 * at, F.lit(3)), 16, 10).cast("int")
            code = F.ascii(c)

            def within(base: int, size: int) -> Column:
                return F.char(F.lit(base) + F.pmod(code - base + step, F.lit(size)))

            return (F.when(c.rlike("[a-z]"), within(97, 26)).when(c.rlike("[A-Z]"), within(65, 26))
                    .when(c.rlike("[0-9]"), within(48, 10)).otherwise(c))

        return F.array_join(F.transform(F.split(half, ""), shift), "")

    def turn(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(moved(s["a"], s["b"], i).alias("a"), s["b"].alias("b"))).otherwise(
            F.struct(s["a"].alias("a"), moved(s["b"], s["a"], i).alias("b")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def replace_cards(run: Column, key: str) -> Column:
    """The run of digit groups with each card number in it replaced; other numbers around them stay."""
    def renewed(card: Column) -> Column:
        body = permute_digits(_digits(card).substr(F.lit(1), F.length(_digits(card)) - 1), key, "card")
        return F.aggregate(F.array(body), F.lit(""), lambda _, b: refill(card, F.concat(b, check_digit(b))))

    def step(part: Column, s: Column, i: Column) -> Column:
        rest = part.substr(i + 1, F.lit(LONGEST_CARD + 1))
        forms = F.array(*[F.regexp_extract(rest, f"^(?:{form})(?!\\d)", 0) for form in CARD_FORMS])
        cards = F.filter(forms, lambda c: (c != "") & F.call_function("luhn_check", _digits(c)))
        other = F.struct((i + 1).alias("at"), F.concat(s["out"], part.substr(i + 1, F.lit(1))).alias("out"))
        found = F.transform(F.slice(cards, 1, 1), lambda c: F.struct((i + F.length(c)).alias("at"), F.concat(s["out"], renewed(c)).alias("out")))
        opens = part.substr(i, F.lit(1)).rlike(r"\D")
        return F.when(i < s["at"], s).when(opens, F.coalesce(F.get(found, F.lit(0)), other)).otherwise(other)

    def stretch(s: Column, part: Column) -> Column:
        """Go on in the next part, which starts one character early, from where the last card ended."""
        size = F.least(F.length(part) - 1, F.lit(STRETCH))
        start = F.struct((s["over"] + 1).alias("at"), F.lit("").alias("out"))
        return F.aggregate(F.sequence(F.lit(1), size), start, lambda t, i: step(part, t, i), lambda t: F.struct(
            F.greatest(t["at"] - 1 - size, F.lit(0)).alias("over"), F.concat(s["out"], t["out"]).alias("out")))

    # Long runs are read in stretches, so that the time grows with their length and not with its square.
    parts = F.transform(F.sequence(F.lit(0), F.length(run) - 1, F.lit(STRETCH)), lambda at: F.when(
        at > 0, run.substr(at, F.lit(STRETCH + LONGEST_CARD + 2))).otherwise(F.concat(F.lit(" "), run.substr(F.lit(1), F.lit(STRETCH + LONGEST_CARD + 1)))))
    new = F.aggregate(parts, F.struct(F.lit(0).alias("over"), F.lit("").alias("out")), stretch, lambda s: s["out"])
    # A card number may also be grouped in another way, if it stands alone.
    alone = (F.length(_digits(run)) <= 19) & F.call_function("luhn_check", _digits(run))
    return F.aggregate(F.array(new), F.lit(""), lambda _, n: F.when((n == run) & alone, renewed(run)).otherwise(n))


def _whole(pattern: str) -> str:
    """The pattern for a value on its own: what may stand around it is already checked."""
    return f"^(?:{pattern})$"


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its validation stays."""
    digits = _digits(value)
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("bigint"))
    whole = F.aggregate(octets, F.lit(0).cast("bigint"), lambda s, o: s * 256 + o)
    moved_address = permute_number(whole, 65536, 65536, key, "address")
    address = F.aggregate(F.array(moved_address), F.lit(""), lambda _, v: F.concat_ws(
        ".", *[F.pmod(F.shiftright(v, n), F.lit(256)).cast("string") for n in (24, 16, 8, 0)]))
    form = (F.when(value.rlike("/"), "dd/MM/yyyy").when(value.rlike(r"\."), "dd.MM.yyyy").otherwise("yyyy-MM-dd"))
    day = F.coalesce(*[F.try_to_timestamp(value, F.lit(f)).cast("date") for f in ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy")])
    number_of_day = F.datediff(day, F.lit(FIRST_DAY)).cast("bigint")
    new_day = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(number_of_day, *DAYS, key, "date").cast("int"))
    date = F.when(form == "dd/MM/yyyy", F.date_format(new_day, "dd/MM/yyyy")).when(
        form == "dd.MM.yyyy", F.date_format(new_day, "dd.MM.yyyy")).otherwise(F.date_format(new_day, "yyyy-MM-dd"))
    country = F.greatest(F.length(digits) - 10, F.lit(0))  # a country code stays
    number = F.concat(digits.substr(F.lit(1), country), permute_digits(digits.substr(country + 1, F.lit(10)), key, "number"))
    at = F.instr(value, "@")
    return (
        F.when(at > 0, F.concat(permute_name(value.substr(F.lit(1), at - 1), key), value.substr(at, F.length(value))))
        .when(value.rlike(_whole(DATE)), F.when(number_of_day.between(0, DAYS[0] * DAYS[1] - 1), date).otherwise(value))
        .when(value.rlike(_whole(ADDRESS)), F.when(F.forall(octets, lambda o: o <= 255), address).otherwise(value))
        .when(value.rlike(_whole(CARD)), replace_cards(value, key))
        .when(value.rlike(_whole(f"{PHONE}|{IDENTITY}")), refill(value, number))
        .otherwise(value)
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """All columns with the text's personal data replaced, then ``n_replaced`` (long): the places that changed.

    Card numbers with nothing but a blank or hyphen between them are one place.

    A null text stays null and an empty one empty, with nothing replaced. Each row is rewritten on its own and
    nothing shuffles, so repeated rows give equal results and an empty table an empty one. A column named
    ``n_replaced`` is replaced.
    """
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    columns = [c for c in docs.columns if c != "n_replaced"]
    marked = docs.select(*columns, F.when(F.col(text).rlike(r"[\d@]"), found).alias("_found"))
    new = F.transform("_found", lambda v: pseudonym(v, key))
    gaps = F.split(text, ANY, -1)
    renewed = marked.withColumn("_new", F.when(F.size("_found") > 0, new))
    joined = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get("_new", i), F.lit("")))), "")
    return renewed.select(
        *[F.when(F.col("_new").isNotNull(), joined).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in columns],
        F.coalesce(F.size(F.filter(F.arrays_zip("_found", "_new"), lambda p: p["_found"] != p["_new"])), F.lit(0))
        .cast("long").alias("n_replaced"))
