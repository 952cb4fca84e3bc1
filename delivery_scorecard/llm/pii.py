"""Replacing personal data by surrogates that keep its kind, format and coreference.

Each detected entity gets a replacement drawn from a keyed hash: digits for digits and letters for
letters, an address for an address, a name of the same gender and script for a name. The same
entity gets the same surrogate everywhere, and a check over the corpus makes sure that no two
entities share one and that none is another entity's real value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
#: With a country code, or an area code in brackets that is not a year.
PHONE = r"(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?|\((?!(?:19|20)\d\d\))\d{2,6}\))(?:[ .-]?\d{2,4}){2,3}(?!\d)"
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
NUMBER = r"(?<![\p{L}\p{N}.])\d{3,4}(?:[ -]?\d{3,4}){2,4}(?![\p{L}\p{N}])"
#: The country code at the start of an international number; all codes not listed have three digits.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н")
NAME = (r"(?<!\p{L})(?:" + "|".join(FEMALE_TITLES + MALE_TITLES) + r")\.? \p{Lu}[\p{L}'-]++(?: \p{Lu}[\p{L}'-]++)?")
ENTITY = "|".join((EMAIL, PHONE, ADDRESS, ACCOUNT, NUMBER, NAME))

#: Given names and surname syllables of surrogates, by script.
LATIN = {"female": ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sara"),
         "male": ("Adam", "Bruno", "Daniel", "Felix", "Lukas", "Martin", "Oscar", "Victor"),
         "syllables": ("ba", "del", "fo", "gar", "hin", "ka", "lem", "mo", "nar", "pe", "ros", "san", "tu", "vel", "wi", "zor")}
CYRILLIC = {"female": ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
            "male": ("Антон", "Борис", "Виктор", "Иван", "Лев", "Максим", "Олег", "Павел"),
            "syllables": ("ба", "вел", "го", "дар", "зи", "ка", "лем", "мо", "нар", "пе", "рос", "сан", "ту", "фе", "хан", "чи")}
CYRILLIC_LETTERS = "абвгдежзийклмнопрстуфхцчшщъыьэюя"
#: From this attempt on a surrogate is longer than what it replaces, so that there is room for all.
LONGER_FROM = 3


def _kind(mention: Column) -> Column:
    def matches(pattern: str) -> Column:
        return mention.rlike(f"^(?:{pattern})$")

    return (F.when(F.contains(mention, F.lit("@")), "email").when(matches(ADDRESS), "address")
            .when(matches(NAME), "name").otherwise("digits"))


def _is_female(mention: Column) -> Column:
    return F.regexp_extract(mention, r"^([^\s.]+)\.? ", 1).isin(*FEMALE_TITLES)


def _entity(mention: Column, kind: Column) -> Column:
    """What mentions of the same entity share: digits without their format, the gender and name of a
    person without the title, or the text in lower case."""
    person = F.concat(F.when(_is_female(mention), "f ").otherwise("m "), F.lower(F.regexp_replace(mention, r"^\S+ ", "")))
    return (F.when(kind == "digits", F.regexp_replace(F.upper(mention), "[^A-Z0-9]", ""))
            .when(kind == "name", person).otherwise(F.lower(mention)))


def _number(digest: Column, at: Column | int, size: int = 4) -> Column:
    """A number from the hexadecimal digits after a place."""
    return F.conv(F.substring(digest, F.lit(at) + 1, F.lit(size)), 16, 10).cast("long")


def _recast(text: Column, digest: Column) -> Column:
    """The text with each digit and letter replaced by one that depends on its place among these."""
    def step(done: Column, char: Column) -> Column:
        drawn = _number(digest, done["at"] * 2 % 124)
        cyrillic = F.substring(F.lit(CYRILLIC_LETTERS), (drawn % len(CYRILLIC_LETTERS) + 1).cast("int"), F.lit(1))
        new = (F.when(char.rlike("[0-9]"), (drawn % 10).cast("string"))
               .when(char.rlike(r"\p{IsCyrillic}"), F.when(char.rlike(r"\p{Lu}"), F.upper(cyrillic)).otherwise(cyrillic))
               .when(char.rlike(r"\p{Lu}"), F.char(drawn % 26 + 65)).when(char.rlike(r"\p{L}"), F.char(drawn % 26 + 97)))
        return F.struct((done["at"] + F.when(new.isNull(), 0).otherwise(1)).alias("at"),
                        F.concat(done["text"], F.coalesce(new, char)).alias("text"))

    return F.aggregate(F.split(text, ""), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda done: done["text"])


def _person(mention: Column, digest: Column) -> Column:
    title = F.regexp_extract(mention, r"^\S+ ", 0)
    female = _is_female(mention)

    def drawn(names: dict[str, tuple[str, ...]]) -> Column:
        def pick(kind: str, at: int) -> Column:
            return F.element_at(F.array(*map(F.lit, names[kind])), (_number(digest, at) % len(names[kind]) + 1).cast("int"))

        surname = F.initcap(F.concat(*(pick("syllables", at) for at in (4, 8, 12, 16))))
        given = F.when(female, pick("female", 0)).otherwise(pick("male", 0))
        return F.when(F.regexp_count(mention, F.lit(" ")) > 1, F.concat(given, F.lit(" "), surname)).otherwise(surname)

    return F.concat(title, F.when(mention.rlike(r"\p{IsCyrillic}"), drawn(CYRILLIC)).otherwise(drawn(LATIN)))


def _surrogate(mention: Column, kind: Column, digest: Column, attempt: Column) -> Column:
    """The replacement of a mention of the entity that the digest was made from."""
    local, more = F.substring_index(mention, "@", 1), F.when(attempt >= LONGER_FROM, F.substring(digest, 100, 12)).otherwise("")
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_number(digest, i * 4) % 254 + 1).cast("string")), ".")
    head = F.regexp_extract(mention, f"^(?:{COUNTRY}|[A-Z]{{2}})?", 0)  # the country stays
    tail = F.substring(mention, F.length(head) + 1, F.length(mention))
    return (F.when(kind == "email", F.concat(_recast(local, digest), more, F.lit("@example.org")))
            .when(kind == "address", octets).when(kind == "name", F.concat(_person(mention, digest), F.translate(more, "0123456789", "ghijklmnop")))
            .otherwise(F.concat(head, _recast(tail, digest), F.translate(more, "abcdef", "012345"))))


def surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """`mention` and `surrogate` for every distinct mention; distinct entities get distinct ones."""
    mentions = (mentions.select("mention").distinct().withColumn("kind", _kind(F.col("mention")))
                .withColumn("entity", _entity(F.col("mention"), F.col("kind"))).checkpoint())
    real = mentions.select(F.col("entity").alias("drawn")).distinct()
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "entity", "attempt"), 512)
    open_ = mentions.groupBy("kind", "entity").agg(F.min("mention").alias("mention")).withColumn("attempt", F.lit(0))
    settled = None
    while True:
        # Surrogates are compared like entities, so one spelling speaks for all.
        tried = open_.withColumn("digest", digest).withColumn("drawn", _entity(
            _surrogate(F.col("mention"), F.col("kind"), F.col("digest"), F.col("attempt")), F.col("kind"))).checkpoint()
        taken = real if settled is None else real.union(settled.select("drawn"))
        first = tried.groupBy("drawn").agg(F.min(F.struct("kind", "entity")).alias("first")).join(taken, "drawn", "left_anti")
        won = tried.join(first, "drawn").where(F.struct("kind", "entity") == F.col("first")).drop("first")
        settled = (won if settled is None else settled.union(won.select(settled.columns))).checkpoint()
        open_ = (tried.join(won.select("kind", "entity"), ["kind", "entity"], "left_anti")
                 .select("kind", "entity", "mention", (F.col("attempt") + 1).alias("attempt")).checkpoint())
        if open_.isEmpty():
            break
    return (mentions.join(settled.select("kind", "entity", "digest", "attempt"), ["kind", "entity"])
            .select("mention", _surrogate(F.col("mention"), F.col("kind"), F.col("digest"), F.col("attempt")).alias("surrogate")))


def replace_personal_data(docs: DataFrame, key: str = "surrogates") -> DataFrame:
    """The documents with all columns, their texts' personal data replaced by surrogates.

    `key` decides the surrogates; keep it secret where real values must not be guessed and checked.
    Null and empty texts stay as they are. Repeated rows get the same text. If there is a column
    n_chars, it follows the new text.
    """
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), "text", F.xxhash64("text").alias("text_hash"))
    entity = F.lit(ENTITY)
    touched, clean = rows.where(F.col("text").rlike(ENTITY)), rows.where(~F.coalesce(F.col("text").rlike(ENTITY), F.lit(False)))
    held = touched.select("text_hash", F.explode(F.array_distinct(F.regexp_extract_all("text", entity, F.lit(0)))).alias("mention")).distinct().checkpoint()
    # A text's replacements are one map; texts that share a hash share the map, which does no harm.
    maps = (held.join(surrogates(held, key), "mention").groupBy("text_hash")
            .agg(F.map_from_entries(F.collect_set(F.struct("mention", "surrogate"))).alias("new")))
    parts = F.arrays_zip(F.split("text", ENTITY, -1).alias("gap"), F.regexp_extract_all("text", entity, F.lit(0)).alias("mention"))
    text = F.array_join(F.transform(parts, lambda p: F.concat(
        p["gap"], F.coalesce(F.element_at("new", F.coalesce(p["mention"], F.lit(""))), p["mention"], F.lit("")))), "")
    replaced = touched.join(maps, "text_hash").select("row", text.alias("text")).union(clean.select("row", "text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return replaced.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
