"""Replace personal data in texts by surrogates of the same kind.

Found are e-mail addresses, phone numbers, IPv4 addresses, payment card and bank account (IBAN)
numbers, long hexadecimal secrets, and names of persons: a form of address or a known given
name, then a capitalised word.  Once a document names a person so, every other capitalised
mention of that name in it counts too.  Numbers are compared without blanks and signs, so one
number has one surrogate however it is written.  A surrogate is drawn from a keyed hash of the
entity, so one entity has one surrogate in all documents, and nobody without the key can
link the two.  It keeps the format: lengths, separators, capitals, the check digit
of a card; for names, also the gender and the script.

Two entities could draw the same surrogate, or one that is another's real value.  All
distinct entities are therefore compared before texts change, and all but the smallest
of those that clash draw again until none do.

Defined results: a null text stays null, an empty text empty.  Other
columns do not matter, and repeated rows change alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import checkpoint_dir

#: Forms of address by gender, in lower case without a full stop.
TITLES = {
    "m": "mr herr monsieur señor sr don господин κύριος",
    "f": "mrs ms miss frau madame señora sra doña госпожа κυρία",
}
#: Common given names by gender.
GIVEN_NAMES = {
    "m": "james john robert michael william david richard thomas charles peter hans karl jürgen klaus stefan pierre jean "
    "michel andré luc carlos josé juan miguel antonio иван сергей дмитрий νίκος γιώργος",
    "f": "mary patricia jennifer linda elizabeth susan sarah karen anna emma ursula petra sabine claudia marie sophie "
    "isabelle camille maría carmen lucía elena sofía мария ольга анна μαρία ελένη",
}
GENDER_OF_TITLE = {word: gender for gender, words in TITLES.items() for word in words.split()}
GENDER_OF_NAME = {word: gender for gender, words in GIVEN_NAMES.items() for word in words.split()}

#: Forms of address of a language that writes nouns with capitals, so that a second capitalised word may be no name.
NOUNS_TOO = {"herr", "frau"}

#: Consonants, vowels and the endings of male and female given names in each script.
SOUNDS = {
    "latin": ("bdfgklmnprstv", "aeiou", {"m": "o", "f": "a", "": "er"}),
    "cyrillic": ("бдгклмнпрств", "аеиоу", {"m": "ий", "f": "а", "": "ов"}),
    "greek": ("βδγκλμνπρστφ", "αειου", {"m": "ος", "f": "α", "": "ου"}),
}

PATTERN = regex.compile(
    r"(?P<email>[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+)"
    r"|(?<![\p{N}.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\p{N})"
    r"|(?<![\p{L}\p{N}])(?P<secret>(?=[0-9A-Fa-f]*\d)[0-9A-Fa-f]{32,128})(?![\p{L}\p{N}])"
    r"|(?<![\p{L}\p{N}])(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)(?![\p{L}\p{N}])"
    r"|(?<!\p{N})(?P<card>\d(?:[ -]?\d){12,18})(?!\p{N})"
    r"|(?<![\p{L}\p{N}])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d(?:[ .-]?\d){5,11}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\p{N})"
)
NAMES = regex.compile(r"(?<!\p{L})(?P<first>\p{Lu}\p{L}+)\.? (?P<second>\p{Lu}\p{L}+)(?: (?P<third>\p{Lu}\p{L}+))?")
CAPITALISED = regex.compile(r"(?<!\p{L})\p{Lu}\p{L}+")
SEPARATORS = regex.compile(r"[^\p{L}\d+]+")
SIGNS = regex.compile(r"[@\d]")

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Entity:
    """A piece of personal data: where it stands, its kind, and the form that mentions share."""

    start: int
    end: int
    kind: str
    value: str


def find_entities(text: str) -> list[Entity]:
    """The entities of a text in order; none overlap."""
    found = []
    if SIGNS.search(text):
        for m in PATTERN.finditer(text):
            value = m[0].lower() if m.lastgroup in ("email", "secret") else m[0]
            if m.lastgroup in ("iban", "card", "phone"):
                value = SEPARATORS.sub("", value)
            found.append(Entity(m.start(), m.end(), m.lastgroup, value))
    taken, names = {i for e in found for i in range(e.start, e.end)}, {}
    for m in NAMES.finditer(text, overlapped=True):
        first = m["first"].lower()
        if first in GENDER_OF_TITLE:
            full = m["third"] and (first not in NOUNS_TOO or m["second"].lower() in GENDER_OF_NAME)
            parts = [("second", GENDER_OF_TITLE[first]), ("third", "")] if full else [("second", "")]
        elif first in GENDER_OF_NAME:
            parts = [("first", GENDER_OF_NAME[first]), ("second", "")]
        else:
            continue
        for part, gender in parts:
            if m.start(part) not in taken:
                names.setdefault(m[part].lower(), f"name{gender}")
    for m in CAPITALISED.finditer(text) if names else ():
        if (value := m[0].lower()) in names and m.start() not in taken:
            found.append(Entity(*m.span(), names[value], value))
    return sorted(found, key=lambda e: e.start)


def _draws(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """An endless stream of keyed random numbers from 0 to 65,535."""
    block = 0
    while True:
        data = f"{kind}\0{value}\0{attempt}\0{block}".encode()
        digest = hashlib.blake2b(data, key=key).digest()
        yield from (digest[i] << 8 | digest[i + 1] for i in range(0, 64, 2))
        block += 1


def _same_format(text: str, draws: Iterator[int]) -> str:
    """Other digits for digits and other letters for letters."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return "".join(str(next(draws) % 10) if c.isdigit() else letters[next(draws) % 26] if c.isalpha() else c for c in text)


def _iban(country: str, account: str) -> str:
    """An account number with its check digits."""
    digits = "".join(str(int(c, 36)) for c in f"{account}{country}00".upper())
    return f"{country}{98 - int(digits) % 97:02}{account}"


def _laid_out(made: str, original: str) -> str:
    """The characters of a number without separators, set as the original is."""
    signs = iter(made)
    return "".join(c if SEPARATORS.match(c) else next(signs) for c in original)


def _luhn(digits: str) -> int:
    """The check sum of a card number; 0 for a valid one."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _name(value: str, gender: str, draws: Iterator[int]) -> str:
    script = "cyrillic" if "а" <= value[0] <= "џ" else "greek" if "ά" <= value[0] <= "ώ" else "latin"
    consonants, vowels, endings = SOUNDS[script]
    syllables = "".join(consonants[next(draws) % len(consonants)] + vowels[next(draws) % len(vowels)] for _ in range(3))
    return syllables + consonants[next(draws) % len(consonants)] + endings[gender]


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement that ``attempt`` draws for an entity; always another string."""
    draws = _draws(key, kind, value, attempt)
    while True:
        if kind.startswith("name"):
            made = _name(value, kind[4:], draws)
        elif kind == "email":
            local, domain = value.split("@")
            host, top = domain.rsplit(".", 1)
            # a mailbox with few letters has few others of its length, so later attempts lengthen it
            made = f"{_same_format(local + 'x' * attempt, draws)}@{_same_format(host, _draws(key, 'host', domain, 0))}.{top}"
        elif kind == "ip":
            made = ".".join(str(1 + next(draws) % 254) for _ in range(4))
        elif kind == "secret":
            made = "".join("0123456789abcdef"[next(draws) % 16] for _ in value)
        elif kind == "iban":
            made = _iban(value[:2], _same_format(value[4:], draws).upper())
        elif kind == "card":
            made = _same_format(value, draws)
            if _luhn("".join(filter(str.isdigit, value))) == 0:
                made = made[:-1] + "0"
                made = made[:-1] + str(-_luhn("".join(filter(str.isdigit, made))) % 10)
        else:
            # the country: one digit for zones 1 and 7, two or more for others
            kept = regex.match(r"\+(?:[17]|\d\d)|", value).end()
            made = value[:kept] + _same_format(value[kept:], draws)
        if made != value:
            return made


def _entity_rows(batches: Batches) -> Batches:
    """Map (mark, text) to the distinct entities of a batch: (mark, kind, value)."""
    for batch in batches:
        texts = zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
        found = {(mark, e.kind, e.value) for mark, text in texts if text.is_valid for e in find_entities(text.as_py())}
        columns = zip(*found, strict=True) if found else ((), (), ())
        types = (pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["mark", "kind", "value"])


def _redraw(entities: DataFrame, key: bytes) -> DataFrame:
    """Rows (kind, value, attempt) of the entities that need a later attempt than the first."""

    @F.arrow_udf("string")
    def drawn(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist(), strict=True)
        return pa.array([surrogate(key, *row) for row in rows], pa.string())

    group = F.when(F.col("kind").startswith("name"), "name").otherwise(F.col("kind")).alias("group")
    known = entities.select(group, F.col("value").alias("made")).distinct()
    state = entities.withColumn("attempt", F.lit(0))
    while True:
        made = state.select("*", group, drawn("kind", "value", "attempt").alias("made")).checkpoint()
        first = made.groupBy("group", "made").agg(F.min(F.struct("attempt", "kind", "value")).alias("first"), F.count(F.lit(1)).alias("rows"))
        shared = first.where("rows > 1").select("group", "made", "first")
        real = made.select("group", "made").join(known, ["group", "made"]).distinct()
        real = real.withColumn("first", F.lit(None).cast(shared.schema["first"].dataType))
        clashes = shared.join(real, ["group", "made"], "left_anti").unionByName(real).checkpoint()
        if clashes.isEmpty():
            return made.where("attempt > 0").select("kind", "value", "attempt")
        again = F.col("group").isNotNull() & ~F.coalesce(F.struct("attempt", "kind", "value") == F.col("first"), F.lit(False))
        marked = made.join(clashes.withColumn("clash", F.lit(True)), ["group", "made"], "left")
        state = marked.select("kind", "value", (F.col("attempt") + F.when(F.col("clash") & again, 1).otherwise(0)).alias("attempt"))


def _replacer(key: bytes) -> Callable[[Batches], Batches]:
    """Map (id, text, later attempts) to (id, text with surrogates, spans of the surrogates)."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replace(text: str, redrawn: list[dict] | None) -> tuple[str, list[dict]]:
        attempts = {(x["kind"], x["value"]): x["attempt"] for x in redrawn or ()}
        parts, at, length, spans = [], 0, 0, []
        for e in find_entities(text):
            made = surrogate(key, e.kind, e.value, attempts.get((e.kind, e.value), 0))
            original = text[e.start : e.end]
            if e.kind.startswith("name"):
                made = made.upper() if original.isupper() else made.capitalize()
            elif e.kind in ("iban", "card", "phone"):
                made = _laid_out(made, original)
            elif e.kind == "secret" and original.isupper():
                made = made.upper()
            parts += [text[at : e.start], made]
            length += e.start - at
            spans.append({"kind": e.kind[:4] if e.kind.startswith("name") else e.kind, "start": length, "end": length + len(made)})
            at, length = e.end, length + len(made)
        return "".join([*parts, text[at:]]), spans

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = zip(part.column(1), part.column(2), strict=True)
                made = [replace(text.as_py(), later.as_py()) if text.is_valid else (None, []) for text, later in texts]
                columns = [part.column(0), pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], span)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text", "entities"])

    return rows


def replace_entities(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, text, entities)`` for every row, with surrogates in the text and the kind and place of each.

    Only if entities clash, the texts are joined with the later attempts that they need.
    """
    checkpoint_dir(docs.sparkSession)
    mark = F.xxhash64(text_col).alias("mark")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), mark)
    mentions = texts.select("mark", "text").mapInArrow(_entity_rows, "mark long, kind string, value string").distinct().checkpoint()
    later = _redraw(mentions.select("kind", "value").distinct(), key).checkpoint()
    if later.isEmpty():
        rows = texts.select("id", "text", F.lit(None).cast("array<struct<kind:string,value:string,attempt:int>>").alias("later"))
    else:
        needed = mentions.join(later, ["kind", "value"]).groupBy("mark")
        needed = needed.agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("later")).checkpoint()
        rows = texts.join(needed, "mark", "left").select("id", "text", "later")
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, text string, entities array<struct<kind:string,start:int,end:int>>"
    return rows.mapInArrow(_replacer(key), schema)
