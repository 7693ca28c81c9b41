"""Default templates for the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text to match, with its label and the minimum similarity (0 to 1) for a match."""

    name: str
    label: str
    text: str
    min_similarity: float = 1.0


# Phrases that indicate a license family wherever they appear in a document.
KEY_PHRASES = (
    LicenseTemplate("cc by", "cc-by", "cc by"),
    LicenseTemplate("general public license", "gpl", "general public license"),
    LicenseTemplate("all rights reserved", "reserved", "all rights reserved"),
)

# Common names of specific licenses.
LICENSE_NAMES = (
    LicenseTemplate("agpl name", "agpl", "Affero General Public License"),
    LicenseTemplate("apache name", "apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("cc by-nc name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc by-nd name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc by-sa name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0 name", "cc0", "CC0 1.0"),
    LicenseTemplate("creative commons name", "cc-by", "Creative Commons Attribution"),
    LicenseTemplate("lgpl name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("mit name", "mit", "MIT License"),
    LicenseTemplate("mpl name", "mpl", "Mozilla Public License"),
)

# Opening sentences of standard license notices. Fuzzy-matched, as they are often slightly reworded.
NOTICES = (
    LicenseTemplate(
        "apache notice",
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        0.8,
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.8,
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.8,
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        0.8,
    ),
    LicenseTemplate(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.8,
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file",
        0.8,
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
        0.8,
    ),
)

TEMPLATES = (*KEY_PHRASES, *LICENSE_NAMES, *NOTICES)
