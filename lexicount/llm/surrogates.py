"""Replace personal data by keyed surrogates of the same type and format.

A surrogate is a keyed permutation of all values of one format, which leaves none
as it was: digits become digits, letters become letters of the same script and
case, vowels stay vowels, and given names stay within the names of one gender.  The parts of a
name are replaced one by one, wherever they stand in a document that names the
person with a title or a common given name.  The same value
gets the same surrogate in every document, and different values never share
one, without any table of assignments; ``colliding`` checks this on the
results.  Check digits, number ranges and separators are kept valid.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common given names by gender.
_GIVEN = [
    """Alice Amanda Amelia Amy Andrea Anna Anne Barbara Betty Camille Carmen Carol Catherine Charlotte Christine Clara Claire
    Deborah Donna Dorothy Elena Elizabeth Emily Emma Eva Fatima Hannah Helen Ines Isabel Jane Jennifer Jessica Julia Julie Karen
    Kate Katharina Laura Linda Lisa Lucia Margaret Maria Marie Mary Michelle Nancy Nicole Nina Olivia Patricia Paula Rachel
    Rebecca Ruth Sandra Sara Sarah Sofia Sophie Susan Teresa Ursula""".split(),
    """Adam Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Bruno Carlos Charles Christopher Daniel David Edward Eric Felix
    Francisco François Frank George Hans Henry Hugo James Jan Jason Jean Jeffrey John Jonas Jonathan Joseph José Juan Kevin Leo
    Louis Lucas Luis Manuel Martin Matthew Michael Miguel Mohammed Nicolas Oscar Patrick Paul Pedro Peter Philippe Pierre Richard
    Robert Ronald Simon Stefan Stephen Steven Thomas Victor William Wolfgang""".split(),
]
_KNOWN = "|".join(name for gender in _GIVEN for name in gender)
_TITLE = "(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora?)"
#: Accents and vowel signs that follow their letter as characters of their own.
_MARKS = "".join(chr(c) for c in range(0x300, 0x3100) if unicodedata.category(chr(c)) in ("Mn", "Mc"))
_LETTER = rf"[^\W\d_][{_MARKS}]*"
_HAN = "[\u3005\u3400-\u4dbf\u4e00-\u9fff]"
_CAPITAL = rf"[^\W\d_a-z][{_MARKS}]*"
_CAPITALIZED = rf"(?!{_TITLE}\b)(?:{_HAN}+|(?:{_CAPITAL}['’])?{_CAPITAL}(?:{_LETTER})+(?:-{_CAPITAL}(?:{_LETTER})+)*)"
_INITIALS = rf"(?:{_CAPITAL}\. ?)*"

#: Access tokens by their usual beginnings, which stay.
_TOKEN_START = "AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abeoprs]-|AIza|sk-|[sr]k_live_|hf_|npm_|eyJ"

#: What is looked for, first match first.  Names begin after a title or with a common given name.
PATTERNS = {
    "token": rf"(?<![\w-])(?:{_TOKEN_START})(?=[\w.-]*\d)[A-Za-z0-9_-]{{16,}}(?:\.[A-Za-z0-9_-]+)*",
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"\b(?=[0-9a-fA-F]*\d)(?=\d*[a-fA-F])[0-9a-fA-F]{32,}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d(?:[ -]?\d){5,11}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?:(?:\b{_TITLE}\.? )+|\b(?=(?:{_KNOWN}) [^\W\d_a-z][^\W\d_]))(?P<name>{_INITIALS}{_CAPITALIZED}(?: {_INITIALS}{_CAPITALIZED}){{0,2}})",
}
#: A line without any of these holds none of the patterns.
_CUE = re.compile(rf"[@\d]|{_TITLE}[. ]|(?:{_KNOWN}) |[a-fA-F]{{32}}")
_LETTERS_ONLY = re.compile(rf"{_HAN}+|(?:(?!{_HAN}){_LETTER})+")
_ANY = re.compile("|".join(f"(?P<kind_{kind}>{pattern})" for kind, pattern in PATTERNS.items()))

#: Letters that may stand for each other; each group also has its capitals.
_LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "âêîôû", "äöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
_GROUPS = ["0123456789", *(x for group in _LETTERS for x in (group, group.upper()))]


def _class(letter: str) -> tuple:
    """What a letter of any script has in common with those that may replace it."""
    paired = letter.swapcase().swapcase() == letter != letter.swapcase()
    return unicodedata.name(letter, "").split(" ")[0], letter.isupper(), paired


class _Groups(dict):
    """The group and place of each letter; letters not listed above go with their like among 256 neighbours."""

    def __missing__(self, letter: str) -> tuple[str, int] | None:
        if not letter.isalpha():
            return None
        first = ord(letter) & ~255
        near = (chr(c) for c in range(first, first + 256))
        group = "".join(x for x in near if x.isalpha() and x not in _LISTED and _class(x) == _class(letter))
        self.update({x: (group, at) for at, x in enumerate(group)})
        return self[letter]


_LISTED = frozenset("".join(_GROUPS))
_GROUP_OF = _Groups({letter: (group, at) for group in _GROUPS for at, letter in enumerate(group)})
_HEX = ["0123456789abcdef", "0123456789ABCDEF", "0123456789abcdefABCDEF"]


def _usual(part: str) -> str:
    """A part of a name with only its first letter in capitals, if all were."""
    usual = part.capitalize()
    return usual if len(part) > 1 and usual.upper() == part else part


def _luhn(digits: list[int]) -> int:
    """The digit that completes a card number."""
    doubled = (sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(reversed(digits)))
    return -sum(doubled) % 10


class Surrogates:
    """Keyed permutations for each kind of value."""

    def __init__(self, key: bytes):
        self.key = key
        self.known: dict[tuple[str, str], str] = {}

    def _mixed(self, values: list[int], sizes: list[int], tweak: str, sign: int) -> None:
        """Shift each half in turn by a keyed hash of the other; a ``sign`` of -1 undoes this."""
        half = (len(values) + 1) // 2
        for step in range(8)[::sign]:
            moving, fixed = (range(half), values[half:]) if step % 2 == 0 else (range(half, len(values)), values[:half])
            told = hmac.digest(self.key, f"{tweak}|{step}|{sizes}|{fixed}".encode(), "sha256")
            shifts = b"".join(hmac.digest(self.key, told + n.to_bytes(4), "sha256") for n in range(len(values) // 8 + 1))
            for k, at in enumerate(moving):
                values[at] = (values[at] + sign * int.from_bytes(shifts[4 * k : 4 * k + 4])) % sizes[at]

    def _permuted(self, values: list[int], sizes: list[int], tweak: str) -> list[int]:
        """Permute all sequences of these sizes, leaving none in its place: the next one in a keyed order."""
        self._mixed(values, sizes, tweak, 1)
        for at, size in enumerate(sizes):
            values[at] = (values[at] + 1) % size
            if values[at]:
                break
        self._mixed(values, sizes, tweak, -1)
        return values

    def _letters(self, text: str, tweak: str, groups: dict[str, tuple[str, int]] = _GROUP_OF) -> str:
        """Other letters and digits of the same groups; characters without a group stay."""
        return self._regrouped(text, tweak, [groups[x] if groups is _GROUP_OF else groups.get(x) for x in text])

    def _regrouped(self, text: str, tweak: str, groups: list[tuple[str, int] | None]) -> str:
        found = [group for group in groups if group]
        shape = "".join(group[0][0] if group else x for group, x in zip(groups, text, strict=True))
        new = iter(self._permuted([at for _, at in found], [len(group) for group, _ in found], f"{tweak}|{shape}"))
        return "".join(group[0][next(new)] if group else x for group, x in zip(groups, text, strict=True))

    def _name_part(self, part: str) -> str:
        """Another given name of the same gender, or else letters that end in "a" only if the part does."""
        usual = _usual(part)
        if usual != part:
            return self._name_part(usual).upper()
        for gender in _GIVEN:
            if part in gender:
                order = sorted(gender, key=lambda name: hmac.digest(self.key, name.encode(), "sha256"))
                return order[order.index(part) - 1]
        new = self._renamed(part)
        while any(new in gender for gender in _GIVEN):
            new = self._renamed(new)
        return new

    def _renamed(self, part: str) -> str:
        groups = [_GROUP_OF[x] for x in part]
        if len(part) > 1 and part[-1] in "aeiou":
            last = "a" if part[-1] == "a" else "eiou"
            groups[-1] = (last, last.index(part[-1]))
        return self._regrouped(part, "name", groups)

    def of(self, kind: str, value: str) -> str:
        """The surrogate of a value; the same for each of its occurrences."""
        if (kind, value) not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[kind, value] = self._made(kind, value)
        return self.known[kind, value]

    def _made(self, kind: str, value: str) -> str:
        if kind == "ip":
            return ".".join(map(str, self._permuted([int(part) for part in value.split(".")], [256] * 4, kind)))
        if kind == "secret":
            case = 0 if value == value.lower() else 1 if value == value.upper() else 2
            groups = {letter: (_HEX[case], at) for at, letter in enumerate(_HEX[case])}
            new = self._letters(value, f"{kind}{case}", groups)
            while case == 2 and new in (new.lower(), new.upper()):
                new = self._letters(new, f"{kind}{case}", groups)
            return new
        if kind == "token":
            start = re.match(_TOKEN_START, value)[0]
            return start + self._letters(value[len(start) :], f"token{start}")
        if kind == "card":
            digits = [int(d) for d in value if d.isdigit()]
            if _luhn(digits[:-1]) == digits[-1]:
                new = self._permuted(digits[:-1], [10] * (len(digits) - 1), f"valid|{len(digits)}")
                fresh = iter([*new, _luhn(new)])
                return "".join(str(next(fresh)) if d.isdigit() else d for d in value)
            return self._invalid_card(value)
        if kind == "phone" and value.startswith("+"):
            country = re.match(r"\+\d{1,3}(?=[ (-])|\+\d", value)[0]
            return country + self._letters(value[len(country) :], f"phone{country}")
        if kind == "name":
            return _LETTERS_ONLY.sub(lambda part: self._name_part(part[0]), value)
        if kind == "email":
            name, _, domain = value.rpartition("@")
            host, _, top = domain.rpartition(".")
            return f"{self._letters(f'{name}@{host}', f'email.{top}')}.{top}"
        return self._letters(value, kind)

    def _invalid_card(self, value: str) -> str:
        """A number without a valid check digit gets another such number."""
        new = self._letters(value, "card")
        while _luhn([int(d) for d in new if d.isdigit()][:-1]) == int(new[-1]):
            new = self._letters(new, "card")
        return new

    def replace(self, text: str) -> tuple[str, list[dict]]:
        """The text with all personal data replaced, and the kind, surrogate and new place of each."""
        out, found, end, length = [], [], 0, 0
        for kind, begin, stop in self._places(text):
            value = text[begin:stop]
            new = self.of(kind, value)
            out += [text[end:begin], new]
            length += begin - end
            same = ".".join(str(int(part)) for part in value.split(".")) if kind == "ip" else value
            told = hmac.digest(self.key, f"{kind}|{same}".encode(), hashlib.sha256).hex()
            found.append({"kind": kind, "surrogate": new, "begin": length, "value": told})
            length += len(new)
            end = stop
        return "".join([*out, text[end:]]), found

    def _places(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, begin and end of all personal data, with every other mention of the names found."""
        places = []
        for match in self._matches(text):
            kind = next(k for k in PATTERNS if match[f"kind_{k}"] is not None)
            places.append((kind, *(match.span("name") if kind == "name" else match.span())))
        parts = {part for kind, begin, stop in places if kind == "name" for part in _LETTERS_ONLY.findall(text[begin:stop])}
        # An initial is no name of its own: "A" is a word, too.
        names = {_usual(part) for part in parts if len(part) > 1 or part.lower() == part.upper()}
        if not names:
            return places
        # Names in Han characters may stand between other words without a space.
        unspaced = "|".join(sorted((name for name in names if re.match(_HAN, name)), key=len, reverse=True))
        word_of = re.compile(f"{unspaced}|(?:(?!{unspaced}){_HAN})+|{_LETTERS_ONLY.pattern}") if unspaced else _LETTERS_ONLY
        mentions, at = [], 0
        for _, begin, stop in [*places, ("", len(text), len(text))]:
            mentions += [("name", *word.span()) for word in word_of.finditer(text, at, begin) if _usual(word[0]) in names]
            at = stop
        return sorted(places + mentions, key=lambda place: place[1])

    @staticmethod
    def _matches(text: str) -> Iterator[re.Match]:
        at = 0
        while cue := _CUE.search(text, at):
            begin = max(text.rfind("\n", 0, cue.start()) + 1, at)
            end = text.find("\n", cue.start())
            at = len(text) if end < 0 else end + 1
            yield from _ANY.finditer(text, begin, at)


_ENTITY = "struct<kind:string,surrogate:string,begin:bigint,value:string>"


def with_surrogates(docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's text with surrogates in place of personal data, and its ``entities``.

    Entities have their kind, surrogate and place in the new text, and a keyed
    hash of the original value, which itself is nowhere in the result.  A person
    whom the document never names with a title or a common given name is not found.  Null
    texts stay null and have no entities; texts are read in full.  Rows are
    independent: repeated rows and null ids pass through, and other columns are
    ignored.  Keep ``key`` secret: it gives the original values back.
    """
    slim = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    fields = pa.struct([("kind", pa.string()), ("surrogate", pa.string()), ("begin", pa.int64()), ("value", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            rows = [surrogates.replace(t) if t is not None else (None, []) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(fields))],
                ["id", "text", "entities"],
            )

    out = slim.mapInArrow(run, f"id {kind}, text string, entities array<{_ENTITY}>")
    return out.withColumnsRenamed({"id": id_column, "text": text_column})


def checked(replaced: DataFrame) -> DataFrame:
    """``replaced`` itself, after an error if any of its surrogates collide; it is read twice."""
    if broken := colliding(replaced).limit(5).collect():
        raise ValueError(f"surrogates are not one to one: {broken}")
    return replaced


def colliding(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for several values, and values with several surrogates; none, unless the rules are broken."""
    pairs = replaced.select(F.explode("entities").alias("e")).select("e.kind", "e.surrogate", "e.value").distinct()
    shared = pairs.groupBy("kind", "surrogate").count().where("count > 1").select("kind", F.col("surrogate").alias("of"))
    return shared.union(pairs.groupBy("kind", "value").count().where("count > 1").select("kind", F.col("value").alias("of")))
