"""Phrases and notice templates used for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A distinctive sentence from a licence. Only the best match per ``family`` is kept for each block."""

    label: str
    text: str
    family: str | None = None


# Maps each phrase to its licence label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Sentences from the standard notices of widely used licences.
TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved."),
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("apache-2", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("gpl", "GNU General Public License", "gnu"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2", "gnu"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3", "gnu"),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        "gnu",
    ),
    LicenseTemplate(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        "gnu",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", "gnu"),
    LicenseTemplate("agpl", "GNU Affero General Public License", "gnu"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND 4.0"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
)
