"""Replacement of personal data and secrets by consistent surrogates.

Every detected value is mapped to a made-up one of the same type and format by
a keyed hash. Equal values get equal surrogates in all documents, so that
references hold, and values whose surrogates clash are hashed again until all
are distinct. Everything is built from SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.columns import without

#: Titles that show a person's gender.
MALE = ["Mr", "Herr", "Monsieur", "Señor", "Господин"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"]

#: International numbers, first in the most common grouping, which tells best where a number ends, and national ones.
PHONES = [
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{3,4}\b",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ ./-]?\d{2,4}){2,5}(?!\d)",
    r"(?<![\w.+-])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w|-\d)",
    r"(?<![\w.+-])(?:\(0\d{1,4}\) ?|0\d{1,4}[ /-])\d{3,4}[ -]?\d{3,5}(?!\w|-\d)",
    r"(?<![\w.+-])0[1-9](?:[ .-]\d{2}){4}(?!\w|-\d)",
]

#: Java patterns by type, tried in this order.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+",
    # The label may begin before the keyword, as in DB_PASSWORD. A value without a letter or digit, such as a line of dashes, has no surrogate.
    "secret": r"(?i:password|passwd|secret|token|api[_-]?key)[\w-]*[\"']?\s*[=:]\s*[\"']?(?=[+/._-]*[A-Za-z0-9])[\w+/.-]{8,}=*[\"']?",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "card": r"(?<![\w.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])",
    "phone": "|".join(PHONES),
    "person": rf"(?<!\p{{L}})(?:{'|'.join(MALE + FEMALE)})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
#: The card pattern's group is the only one, so its reference keeps its number.
ANY = "|".join(PATTERNS.values())

#: Every match but a person's name holds one of these.
NEEDED = "[0-9@=:]|AKIA|ASIA"

#: Syllables that made-up names are put together from.
LATIN = ["ba", "de", "fi", "go", "ha", "je", "ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "za"]
CYRILLIC = ["ба", "де", "фи", "го", "ха", "же", "ка", "ло", "ми", "ну", "пе", "ра", "си", "то", "ву", "за"]


def _nibble(digest: Column, at: Column | int) -> Column:
    """The hash's hex digit at a place from 0, around its end, as a number."""
    place = F.lit(at) if isinstance(at, int) else at
    return F.conv(F.substring(digest, F.pmod(place, F.lit(64)).cast("int") + 1, F.lit(1)), 16, 10).cast("int")


def scrambled(value: Column, digest: Column) -> Column:
    """Same length and format: digits become digits, letters letters of the same case, and the rest stays.

    Letters up to f stay in that range, so that hexadecimal values stay so.
    """

    def one(char: Column, at: Column) -> Column:
        n = _nibble(digest, at) * 16 + _nibble(digest, at * 7 + 3)
        pick = lambda letters: F.substring(F.lit(letters), F.pmod(n, F.lit(len(letters))).cast("int") + 1, F.lit(1))
        return (
            F.when(char.rlike("^[0-9]$"), pick("0123456789"))
            .when(char.rlike("^[a-f]$"), pick("abcdef"))
            .when(char.rlike("^[g-z]$"), pick("ghijklmnopqrstuvwxyz"))
            .when(char.rlike("^[A-Z]$"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _name(digest: Column, script: Column, attempt: Column) -> Column:
    """Three syllables, and one more with every attempt, so that there are always names enough."""
    letters = F.when(script, F.lit(CYRILLIC)).otherwise(F.lit(LATIN))
    syllables = F.transform(F.sequence(F.lit(0), attempt + 2), lambda k: F.element_at(letters, _nibble(digest, k) + 1))
    return F.initcap(F.array_join(syllables, ""))


def _surname(person: Column) -> Column:
    return F.element_at(F.split(person, " "), -1)


def _person(value: Column, hashed, attempt: Column, family: Column) -> Column:
    """Title, then a given name if there was one, and the surname that stands for the real one everywhere."""
    words = F.split(value, " ")
    title, cyrillic = words[0], _surname(value).rlike(r"\p{IsCyrillic}")
    female = F.regexp_replace(title, r"\.", "").isin(FEMALE)
    ending = F.when(cyrillic, F.when(female, "ова").otherwise("ов")).otherwise("n")
    given = F.concat(_name(hashed(words[1]), cyrillic, attempt), F.when(cyrillic, F.when(female, "я").otherwise("й")).otherwise(F.when(female, "a").otherwise("o")))
    surname = F.concat(family, ending)
    return F.when(F.size(words) > 2, F.concat_ws(" ", title, given, surname)).otherwise(F.concat_ws(" ", title, surname))


def kind_of(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def surrogate(value: Column, kind: Column, attempt: Column, family: Column, key: str) -> Column:
    """A made-up value of the same type; ``attempt`` gives another one. ``family`` is a person's new surname without its ending."""
    hashed = lambda part: F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), part, F.lit(key)), 256)
    digest = hashed(value)
    octet = lambda k: (F.pmod(_nibble(digest, k) * 16 + _nibble(digest, k + 1), F.lit(254)) + 1).cast("int").cast("string")
    host = F.substring_index(value, "@", -1)
    label = F.regexp_extract(value, r"^([\w-]+[\"']?\s*[=:]\s*)", 1)
    prefix = F.regexp_extract(value, r"^(\+\d|\(?0?)", 1)
    return (
        F.when(kind == "email", F.concat(scrambled(F.substring_index(value, "@", 1), digest), F.lit("@h"), F.substring(hashed(host), 1, 8), F.lit(".example.org")))
        .when(kind == "secret", F.concat(label, scrambled(F.substring(value, F.char_length(label) + 1, F.char_length(value)), digest)))
        .when(kind == "access_key", F.concat(F.substring(value, 1, 4), scrambled(F.substring(value, 5, 100), digest)))
        .when(kind == "ip", F.concat_ws(".", *[octet(k) for k in (0, 2, 4, 6)]))
        .when(kind == "phone", F.concat(prefix, scrambled(F.substring(value, F.char_length(prefix) + 1, F.char_length(value)), digest)))
        .when(kind == "person", _person(value, hashed, attempt, family))
        .when(kind == "surname", _name(digest, value.rlike(r"\p{IsCyrillic}"), attempt))
        .otherwise(F.concat(F.substring(value, 1, 1), scrambled(F.substring(value, 2, 100), digest)))
    )


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(``value``, ``surrogate``) for distinct values, with distinct surrogates that are no values themselves.

    Surnames get theirs first, so that a person has the same one with and
    without a given name, and different people never share one.
    """
    typed = stored(values.select("value", kind_of(F.col("value")).alias("kind")), "values")
    people = typed.where("kind = 'person'").withColumn("surname", _surname(F.col("value")))
    surnames = people.select(F.col("surname").alias("value"), F.lit("surname").alias("kind"), F.lit("").alias("family")).distinct()
    families = _without_clashes(surnames, key).select(F.col("value").alias("surname"), F.col("surrogate").alias("family"))
    named = people.join(families, "surname").select("value", "kind", "family")
    others = typed.where("kind IS NULL OR kind != 'person'").withColumn("family", F.lit(""))
    return _without_clashes(named.unionByName(others), key)


def _without_clashes(values: DataFrame, key: str) -> DataFrame:
    made = lambda rows: stored(rows.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), F.col("attempt"), F.col("family"), key)), "surrogates")
    table = made(values.withColumn("attempt", F.lit(0)))
    while True:
        first = table.groupBy("surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count("*").alias("n")).where("n > 1")
        again = table.join(first, "surrogate").where(F.struct("attempt", "value") != F.col("first")).select("value")
        again = stored(again.union(table.join(table.select(F.col("value").alias("surrogate")), "surrogate", "left_semi").select("value")).distinct(), "clashes")
        if again.isEmpty():
            return table.select("value", "surrogate")
        marked = table.join(again.withColumn("clash", F.lit(1)), "value", "left")
        table = made(marked.select("value", "kind", "family", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt")))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Documents whose personal data and secrets are replaced, with ``n_entities``, the number of replacements.

    Found are e-mail addresses, phone numbers, IPv4 addresses, card numbers,
    access keys, passwords and tokens after their label, and names after a
    title. A text without any stays byte for byte, a null text null. The same
    ``key`` gives the same surrogates in every run, as long as no clash decides
    otherwise. A column ``n_entities`` is replaced, other columns stay.
    """
    docs = without(docs, ["n_entities"])
    body = F.col(f"`{text}`")
    found = F.regexp_extract_all(body, F.lit(ANY), F.lit(0))
    # Few texts hold any of the characters that a match needs; only those meet the full pattern.
    suspect = body.rlike(NEEDED) | body.rlike(PATTERNS["person"])
    has_any = F.coalesce(F.when(suspect, body.rlike(ANY)), F.lit(False))
    touched = docs.where(has_any)
    places = stored(touched.select(F.sha2(body, 256).alias("digest"), found.alias("found")).distinct().select("digest", F.posexplode("found").alias("at", "value")), "entities")
    table = assign_surrogates(places.select("value").distinct(), key)
    by_text = places.join(table, "value").groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("_surrogates"))
    pieces = F.split(body, ANY, -1)
    replaced = F.array_join(F.zip_with(pieces, "_surrogates", lambda p, s: F.concat(p, F.coalesce(s["surrogate"], F.lit("")))), "")
    names = [F.col(f"`{c}`") for c in docs.columns]
    changed = touched.join(by_text, F.sha2(body, 256) == F.col("digest")).select(*[replaced.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns], F.size("_surrogates").alias("n_entities"))
    return docs.where(~has_any).select(*names, F.lit(0).alias("n_entities")).unionByName(changed)
