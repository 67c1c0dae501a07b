"""What license notices look like: one line per license, from which the scan's rules are built.

Each line: label, keyword that every notice has, the name as a regex in which a space stands for
anything between two words, and the versions. A rule is built for the name, and for each version
two more: the name with that version, and the short identifier ("apache-2.0"). An identifier without
a version ("MIT") is a common word, so it counts only where a license is declared.
"""

from __future__ import annotations

LICENSES = (
    ("apache", "apache", "apache(?: software)? licen[sc]e", ("1.0", "1.1", "2.0")),
    ("mit", "mit", "mit(?: x11| expat)? licen[sc]e", ()),
    ("mit-0", "mit", "mit no attribution", ()),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e", ()),
    ("bsd-0-clause", "bsd", "(?:zero|0) clause bsd|bsd 0 clause", ()),
    ("bsd-2-clause", "bsd", "(?:two|2) clause bsd|simplified bsd|bsd 2 clause", ()),
    ("bsd-3-clause", "bsd", "(?:three|3) clause bsd|(?:new|revised) bsd|bsd 3 clause", ()),
    ("bsd-4-clause", "bsd", "(?:four|4) clause bsd|original bsd|bsd 4 clause", ()),
    ("gpl", "gnu", "gnu general public licen[sc]e", ("1.0", "2.0", "3.0")),
    ("lgpl", "gnu", "gnu (?:lesser|library) general public licen[sc]e", ("2.0", "2.1", "3.0")),
    ("agpl", "gnu", "gnu affero general public licen[sc]e", ("1.0", "3.0")),
    ("gfdl", "gnu", "gnu free documentation licen[sc]e", ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", "eclipse public licen[sc]e", ("1.0", "2.0")),
    ("edl", "eclipse", "eclipse distribution licen[sc]e", ("1.0",)),
    ("eupl", "european", "european union public licen[sc]e", ("1.0", "1.1", "1.2")),
    ("cddl", "distribution", "common development and distribution licen[sc]e", ("1.0", "1.1")),
    ("cpl", "common", "common public licen[sc]e", ("1.0",)),
    ("cpal", "common", "common public attribution licen[sc]e", ("1.0",)),
    ("cc-by", "cc", "cc by", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", "cc", "cc by sa", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", "cc", "cc by nc", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", "cc", "cc by nd", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-sa", "cc", "cc by nc sa", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd", "cc", "cc by nc nd", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc0", "cc0", "cc0", ("1.0",)),
    ("cc-by", "attribution", "creative commons attribution", ("2.0", "3.0", "4.0")),
    ("cc-by-sa", "attribution", "creative commons attribution share ?alike", ("2.0", "3.0", "4.0")),
    ("cc-by-nc", "attribution", "creative commons attribution non ?commercial", ("2.0", "3.0", "4.0")),
    ("creative-commons", "creative", "creative commons", ()),
    ("public-domain", "domain", "(?:released into|dedicated to|in) the public domain", ()),
    ("unlicense", "unlicense", "the unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", ("1.0", "2.0")),
    ("isc", "isc", "isc licen[sc]e", ()),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", ()),
    ("libpng", "libpng", "libpng licen[sc]e", ("2.0",)),
    ("boost", "boost", "boost software licen[sc]e", ("1.0",)),
    ("artistic", "artistic", "artistic licen[sc]e", ("1.0", "2.0")),
    ("perl", "perl", "same terms as perl", ()),
    ("python", "python", "python(?: software foundation)? licen[sc]e", ("2.0",)),
    ("php", "php", "php licen[sc]e", ("3.0", "3.01")),
    ("ruby", "ruby", "ruby licen[sc]e", ()),
    ("openssl", "openssl", "openssl licen[sc]e", ()),
    ("curl", "curl", "curl licen[sc]e", ()),
    ("ofl", "sil", "sil open font licen[sc]e", ("1.0", "1.1")),
    ("ubuntu-font", "ubuntu", "ubuntu font licen[sc]e", ("1.0",)),
    ("odbl", "database", "open database licen[sc]e", ("1.0",)),
    ("odc-by", "commons", "open data commons attribution licen[sc]e", ("1.0",)),
    ("pddl", "commons", "open data commons public domain", ("1.0",)),
    ("osl", "open", "open software licen[sc]e", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic", "academic free licen[sc]e", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("ecl", "educational", "educational community licen[sc]e", ("1.0", "2.0")),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", ()),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", ()),
    ("ncsa", "ncsa", "ncsa open source licen[sc]e", ()),
    ("w3c", "w3c", "w3c software(?: notice and)? licen[sc]e", ()),
    ("zpl", "zope", "zope public licen[sc]e", ("1.1", "2.0", "2.1")),
    ("qpl", "public", "q public licen[sc]e", ("1.0",)),
    ("sleepycat", "sleepycat", "sleepycat licen[sc]e", ()),
    ("vim", "vim", "vim licen[sc]e", ()),
    ("lppl", "latex", "latex project public licen[sc]e", ("1.0", "1.1", "1.2", "1.3")),
    ("upl", "universal", "universal permissive licen[sc]e", ("1.0",)),
    ("postgresql", "postgresql", "postgresql licen[sc]e", ()),
    ("sspl", "server", "server side public licen[sc]e", ("1.0",)),
    ("busl", "business", "business source licen[sc]e", ("1.0", "1.1")),
    ("elastic", "elastic", "elastic licen[sc]e", ("1.0", "2.0")),
    ("openrail", "openrail", "openrail(?: m)?", ("1.0",)),
    ("llama", "llama", "llama [0-9.]* ?community licen[sc]e", ()),
    ("mulan", "mulan", "mulan permissive software licen[sc]e", ("1.0", "2.0")),
    ("cecill", "cecill", "cecill(?: free software)?(?: licen[sc]e)?", ("1.0", "1.1", "2.0", "2.1")),
    ("copyright", "copyright", "copyright(?: c)? [0-9]{4}", ()),
    ("proprietary", "proprietary", "proprietary and confidential", ()),
    ("no-redistribution", "redistribution", "redistribution (?:is )?prohibited", ()),
    ("permission-required", "permission", "without (?:prior )?(?:written )?permission", ()),
    ("non-commercial", "commercial", "(?:non|not for) commercial use", ()),
    ("no-training", "training", "not be used (?:for|in) (?:ai|model|machine learning) training", ()),
)

#: Short identifiers that differ from the label.
IDENTIFIERS = {"boost": "bsl", "mulan": "mulanpsl", "python": "psf"}
#: What stands before a declared identifier: "SPDX-License-Identifier: Apache-2.0 OR", "license: ".
DECLARED = r"""(?:(?<=spdx-license-identifier:[^\n]{0,99})|(?<=licen[sc]e["']?[\x20]?[:=][\x20"']{0,3}))"""

#: Phrases that are always reported, by their words.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Between words, and around a notice: anything but a letter, a digit or non-ASCII text.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def bounded(pattern: str) -> str:
    """A regex for whole words of any case; spaces in the pattern become gaps."""
    spaced = pattern.replace(" ?", GAP + "*").replace(" ", GAP + "+")
    return f"(?i)(?<!{WORD})(?:{spaced})(?!{WORD})"


def _word(identifier: str) -> str:
    """The word by which texts with the identifier are found: its longest, which is the rarest."""
    return max(identifier.split("-"), key=len)


def rules() -> list[tuple[str, str, str, int]]:
    """(label, keyword, regex, rank): rank 1 names a version, 2 a license; a lower one wins."""
    out = []
    declared = set()
    for label, keyword, name, versions in LICENSES:
        identifiers = sorted({label, IDENTIFIERS.get(label, label)})
        for version in versions:
            whole, part = version.split(".")
            number = f"{whole}(?:\\.0)?" if part == "0" else f"{whole}\\.{part}"
            out.append((f"{label}-{version}", keyword,
                        bounded(f"(?:{name}) ?(?:version|v)? ?{number}"), 1))
            for short in identifiers:
                out.append((f"{label}-{version}", _word(short),
                            bounded(f"{short.replace('-', ' ')}-{number}"), 1))
        out.append((label, keyword, bounded(name), 2))
        if label not in declared:
            declared.add(label)
            for short in identifiers:  # "-2.0" or "-clause" behind it would make it another one
                out.append((label, _word(short), bounded(f"{DECLARED}{short}(?![-.]{WORD})"), 2))
    return out
