"""License notice templates matched by :mod:`fetchlens.llm.licenses`."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice and the key phrases within it that must match exactly.

    A ``base`` template is a single phrase whose occurrences are also counted.
    """

    label: str
    notice: str
    key_phrases: tuple[str, ...]
    base: bool = False


def base_phrase(label: str, phrase: str) -> Template:
    return Template(label, phrase, (phrase,), base=True)


BASE_PHRASES = (
    base_phrase("cc-by", "CC BY"),
    base_phrase("gpl", "General Public License"),
    base_phrase("reserved", "All rights reserved"),
)

# Standard wording of public license notices, labeled with lowercase SPDX identifiers.
NOTICES = (
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("hereby granted, free of charge", "obtaining a copy"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("Redistribution and use", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("Permission to use", "with or without fee"),
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    *(
        Template(
            f"gpl-{version}.0",
            notice,
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
        for notice in (
            f"licensed under the GNU General Public License, version {version}",
            "under the terms of the GNU General Public License as published by the Free Software"
            f" Foundation, either version {version} of the License",
        )
    ),
    *(
        Template(
            label,
            f"under the terms of the GNU {variant} General Public License",
            (f"{variant} General Public License",),
        )
        for label, variant in (("lgpl", "Lesser"), ("agpl", "Affero"))
    ),
    *(
        Template(f"cc-{terms}".lower(), f"under CC {terms} 4.0", (f"CC {terms}",))
        for terms in ("BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution",
        ("Creative Commons Attribution",),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

DEFAULT_TEMPLATES = BASE_PHRASES + NOTICES
