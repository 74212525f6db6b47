"""PII entity kinds, with their detection patterns and surrogate generators."""

import hmac
import random
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from itertools import chain
from typing import NamedTuple

GIVEN_NAME, SURNAME = "given_name", "surname"
# After this many collisions a format is considered exhausted, and longer surrogates are generated.
MAX_FORMAT_PRESERVING_ATTEMPTS = 12

# Common given names by script and typical gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Camille Carmen Claire Elena Elizabeth Emma Fatima Isabel "
    "Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Olivia Petra Priya Sarah Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Antonio Carlos Daniel David Diego Hans Henri Jacques James John Juan "
    "Klaus Luis Michael Miguel Paul Pedro Peter Pierre Rahul Richard Robert Stefan Thomas William",
    (
        "Latin",
        "either",
    ): "Alex Andrea Casey Dominique Jamie Jean Kim Morgan Robin Sam Sasha Taylor",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Classes of interchangeable characters: digits, and the vowels and consonants of each script.
_CHARACTER_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
# Gendered surname suffixes and vendor-specific access key prefixes.
_GENDERED_ENDING = re.compile(
    r"(?<=..)(?:[oe]va?|sk[ia]|[ое]ва?|ина?|ский|ская|ος|ου|ης)$|$"
)
_KEY_PREFIX = r"AKIA|ASIA|gh[opsu]_|xox[abp]-|sk_live_"

_NAME_POOLS = {
    name: pool.split() for pool in GIVEN_NAMES.values() for name in pool.split()
}
_CLASS_BY_CHARACTER = {
    char: char_class for char_class in _CHARACTER_CLASSES for char in char_class
}
_CAPITALISED = r"[A-ZÀ-ÞĀ-ŽΆ-ΩЀ-Я][^\W\d_]+(?:-[A-ZÀ-ÞΆ-ΩЀ-Я][^\W\d_]+)?"
_GIVEN_NAME_PATTERN = "|".join(_NAME_POOLS)
_TITLES = r"Mrs?|Ms|Mx|Miss|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sra?|Señora?"
_PERSON = re.compile(
    rf"\b(?:(?:{_TITLES})\.? (?!(?:{_GIVEN_NAME_PATTERN}) [A-Z])|((?:(?:{_GIVEN_NAME_PATTERN}) ){{1,4}}))"
    rf"({_CAPITALISED})"
)
PERSON_HINT = rf"(?:{_GIVEN_NAME_PATTERN}|{_TITLES})\.? \p{{Lu}}"


class Mention(NamedTuple):
    """An entity's span in a text, and the normalised ``identity`` shared by all its spellings."""

    start: int
    end: int
    kind: str
    identity: str


def _random_replacement_char(char: str, rng: random.Random) -> str:
    """Return a random character of the same script, class and case, preserving punctuation."""
    if not char.isalnum():
        return char
    if char_class := _CLASS_BY_CHARACTER.get(char.lower()):
        return rng.choice(char_class.upper() if char.isupper() else char_class)

    def get_script_and_category(candidate: str) -> tuple[str, str]:
        return unicodedata.name(candidate, "").partition(" ")[0], unicodedata.category(
            candidate
        )

    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return rng.choice(
        [
            candidate
            for candidate in block
            if get_script_and_category(candidate) == get_script_and_category(char)
        ]
    )


def _scramble(text: str, rng: random.Random) -> str:
    return "".join(_random_replacement_char(char, rng) for char in text)


def _generate_email(address: str, rng: random.Random) -> str:
    prefix, dot, tld = address.rpartition(".")
    return _scramble(prefix, rng) + dot + tld


def _generate_secret(secret: str, rng: random.Random) -> str:
    if re.fullmatch("[0-9a-f:]+", secret):
        return re.sub("[^:]", lambda _: rng.choice("0123456789abcdef"), secret)
    prefix = re.match(f"{_KEY_PREFIX}|", secret)[0]
    return prefix + _scramble(secret[len(prefix) :], rng)


def _generate_ip_address(address: str, rng: random.Random) -> str:
    ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(rng.choice(ranges_by_length[len(octet)])) for octet in address.split(".")
    )


def _generate_number(digits: str, rng: random.Random) -> str:
    """Randomise all but the first digit, which identifies the dialling zone or card network."""
    return digits[0] + _scramble(digits[1:], rng)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10


def _generate_card_number(digits: str, rng: random.Random) -> str:
    payload = _generate_number(digits, rng)[:-1]
    return payload + str((luhn_remainder(digits) - luhn_remainder(payload + "0")) % 10)


def _generate_iban(iban: str, rng: random.Random) -> str:
    country = iban[:2]
    account = _scramble(iban[4:], rng)
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02d}{account}"


def _generate_surname(name: str, rng: random.Random) -> str:
    suffix_match = _GENDERED_ENDING.search(name)
    return _scramble(name[: suffix_match.start()], rng) + suffix_match[0]


def _alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


class EntityKind(NamedTuple):
    """Rules for detecting, normalising and replacing one kind of entity.

    :param hint: a cheap RE2 prefilter that matches every text that ``pattern`` matches.
    :param pattern: a regex whose last matched group, or else the whole match, is the entity.
    """

    hint: str
    pattern: str
    identify: Callable[[str], str]
    draw: Callable[[str, random.Random], str]


_SECRET_NAMES = "password|passwd|secret|token|api[_-]?key"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"

# When matches of two kinds overlap, the kind listed first takes precedence.
ENTITY_KINDS = {
    "secret": EntityKind(
        rf"(?i:{_SECRET_NAMES})|{_KEY_PREFIX}",
        rf"""(?i:{_SECRET_NAMES})["']? ?[:=] ?["']?(\w[^\s"']{{4,}}[^\s"'.,;])"""
        rf"|\b((?:{_KEY_PREFIX})[A-Za-z0-9-]{{16,}})",
        str,
        _generate_secret,
    ),
    "email": EntityKind(
        "@",
        r"(?<![\w.+-])[\w.+-]++@(?:[\w-]+\.)+[^\W\d_]{2,}",
        str.lower,
        _generate_email,
    ),
    "iban": EntityKind(
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?\b",
        _alphanumeric,
        _generate_iban,
    ),
    "ip_address": EntityKind(
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"(?<![0-9])(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
        str,
        _generate_ip_address,
    ),
    "ipv6_address": EntityKind(
        ":[0-9A-Fa-f]*:",
        rf"(?<![\w:])(?:(?:{_HEX_GROUP}:){{7}}|(?:{_HEX_GROUP}:){{2,6}}:(?:{_HEX_GROUP}:){{0,4}})"
        rf"{_HEX_GROUP}(?![\w:])",
        str.lower,
        _generate_secret,
    ),
    "card": EntityKind(
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<![0-9+])(?<![0-9]\.)(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
        r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
        _alphanumeric,
        _generate_card_number,
    ),
    "national_id": EntityKind(
        "[0-9]-[0-9]{2}-[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _alphanumeric,
        _generate_number,
    ),
    "phone": EntityKind(
        r"\+[0-9]|[0-9]{3}[ .-][0-9]{4}",
        r"(?<![0-9])(?:(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+1(?:[ .-]?[0-9]){10}|\+[2-9](?:[ .()-]{0,2}[0-9]){7,13})(?![0-9])",
        _alphanumeric,
        _generate_number,
    ),
}


def find_mentions(
    text: str, kinds: Iterable[str], include_names: bool
) -> list[Mention]:
    """Return the non-overlapping mentions of the given entity kinds, sorted by position."""
    candidates = []
    for kind in kinds:
        for match in re.finditer(ENTITY_KINDS[kind].pattern, text):
            group = match.lastindex or 0
            candidates.append(
                Mention(
                    *match.span(group), kind, ENTITY_KINDS[kind].identify(match[group])
                )
            )
    covered_mask, mentions = bytearray(len(text)), []
    for mention in chain(
        candidates, _find_name_mentions(text) if include_names else ()
    ):
        if not any(covered_mask[mention.start : mention.end]):
            covered_mask[mention.start : mention.end] = b"\1" * (
                mention.end - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)


def _find_name_mentions(text: str) -> Iterable[Mention]:
    """Find full or titled names, and yield every occurrence of their parts in the text."""
    kind_by_name = {}
    for given_names, surname in _PERSON.findall(text):
        kind_by_name |= {name.lower(): GIVEN_NAME for name in given_names.split()}
        kind_by_name[surname.lower()] = (
            GIVEN_NAME if surname in _NAME_POOLS else SURNAME
        )
    for match in re.finditer(rf"\b{_CAPITALISED}", text) if kind_by_name else ():
        if kind := kind_by_name.get(match[0].lower()):
            yield Mention(*match.span(), kind, match[0].lower())


def generate_surrogate(
    secret_key: bytes, kind: str, identity: str, attempt: int = 0
) -> str:
    """Generate a deterministic surrogate identity that can only be derived with the secret key.

    Given names are rotated by one position in a keyed ordering of their pool, so never collide.
    """

    def compute_hmac(*parts: object) -> bytes:
        return hmac.digest(secret_key, "\0".join(map(str, parts)).encode(), "sha256")

    if kind == GIVEN_NAME:
        permuted_names = sorted(
            map(str.lower, _NAME_POOLS[identity.capitalize()]), key=compute_hmac
        )
        return permuted_names[permuted_names.index(identity) - 1]
    rng = random.Random(compute_hmac(kind, identity, attempt))
    surrogate = (_generate_surname if kind == SURNAME else ENTITY_KINDS[kind].draw)(
        identity, rng
    )
    return surrogate + _scramble(
        _alphanumeric(surrogate)[0] * (attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1),
        rng,
    )


def apply_original_format(original: str, identity: str, replacement: str) -> str:
    """Format a surrogate with the separators and capitalisation of the mention it replaces."""
    if original == identity:
        return replacement
    replacement_chars = iter(replacement)
    if len(original) != len(identity) and identity.isalnum():
        formatted = [
            next(replacement_chars, "") if char.isalnum() else char for char in original
        ]
    else:
        formatted = [
            (str.upper if char.isupper() else str)(next(replacement_chars, ""))
            for char in original
        ]
    return "".join([*formatted, *replacement_chars])
