"""Name reference data for the PII operator: common given names, titles and per-script surname generation rules."""

from __future__ import annotations

import hmac
from typing import NamedTuple

# Common given names by script and customary gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Fatima Hannah Ingrid "
        "Isabel Jane Jennifer Jessica Julia Katharina Laura Linda Lucía Margaret Maria Marie Mary Monika Nathalie "
        "Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Teresa Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Diego François George Hans Henry Jacques "
        "James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Nicolas Oliver Paul Peter "
        "Philippe Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics. A capitalised word following one of these is treated as a name.
TITLES = "Mr. Mr Mrs. Mrs Ms. Dr. Prof. Herr Herrn Frau Madame Monsieur Mme Señor Señora Sr. Sra.".split()


class SurnameRules(NamedTuple):
    """Rules for synthetic surnames: consonant-vowel syllables plus a suffix, feminine if ``feminine`` matches."""

    consonants: str
    vowels: str
    endings: tuple[str, ...]
    feminine_endings: tuple[str, ...]
    feminine: str


SURNAME_RULES_BY_SCRIPT = {
    "Latin": SurnameRules(
        "bdfghklmnprstvz",
        "aeiou",
        ("ley", "mann", "rez", "son"),
        ("ska", "nova"),
        "(ska|ov[aá])$",
    ),
    "Cyrillic": SurnameRules(
        "бвгдзклмнпрстф",
        "аеиоу",
        ("ков", "лин", "рев"),
        ("кова", "лина", "рева"),
        "[ая]$",
    ),
    "Greek": SurnameRules(
        "βγδζκλμνπρστφ",
        "αειου",
        ("κίδης", "λάκης", "πουλος"),
        ("κίδου", "λάκη", "πούλου"),
        "[^ς]$",
    ),
}


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each given name to another in its list using a keyed cyclic permutation, so no name maps to itself."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping |= zip(shuffled, [*shuffled[1:], shuffled[0]])
    return mapping
