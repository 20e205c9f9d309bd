"""Name and notice templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for ``label``. Its ``key_phrases`` must match exactly; if there are none, the whole text must."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


LICENSE_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Maps common SPDX identifiers to licence labels.
SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2.0",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "LGPL": "lgpl",
    "AGPL": "agpl",
    "MPL": "mpl",
    "EPL": "epl",
    "BSD": "bsd",
    "ISC": "isc",
    "Unlicense": "unlicense",
}

# Sentences from the published licences and their standard notices.
LICENSE_NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        ("hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            f"{prefix} version {version}",
            ("GNU General Public", f"version {version}"),
        )
        for version in (2, 3)
        for prefix in (
            "under the GNU General Public License,",
            "the terms of the GNU General Public License as published by the Free Software Foundation, either",
        )
    ),
    LicenseTemplate(
        "lgpl", "the GNU Lesser General Public License", ("Lesser General Public",)
    ),
    LicenseTemplate(
        "agpl", "the GNU Affero General Public License", ("Affero General Public",)
    ),
    LicenseTemplate("mpl", "the Mozilla Public License", ("Mozilla Public",)),
    LicenseTemplate("epl", "the Eclipse Public License", ("Eclipse Public",)),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("Redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International",
        ("Creative Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0",)),
    LicenseTemplate("rights-reserved", "All rights reserved"),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, label in SPDX_LABELS.items()
    ),
)
