"""Wording of common licence notices, by label. A text is a notice when it holds most of the wording in the same
relative places and every key phrase in full."""

NOTICES = {
    "mit": [
        ("released under the mit license", ("mit license",)),
        ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
         "documentation files the software to deal in the software without restriction including without limitation "
         "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
         ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    ],
    "apache-2": [
        ("licensed under the apache license version 2 0", ("apache license version 2",)),
    ],
    "gpl-3": [
        ("this work is licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
        ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
         "public license as published by the free software foundation either version 3 of the license",
         ("gnu general public license", "either version 3")),
    ],
    "gpl-2": [
        ("this work is licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
        ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
         "public license as published by the free software foundation either version 2 of the license",
         ("gnu general public license", "either version 2")),
    ],
    "lgpl": [
        ("licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    ],
    "agpl-3": [
        ("licensed under the gnu affero general public license version 3", ("gnu affero general public license",)),
    ],
    "mpl-2": [
        ("this source code form is subject to the terms of the mozilla public license v 2 0",
         ("mozilla public license v 2",)),
        ("licensed under the mozilla public license version 2 0", ("mozilla public license version 2",)),
    ],
    "bsd": [
        ("redistribution and use in source and binary forms with or without modification are permitted provided that "
         "the following conditions are met", ("redistribution and use in source and binary forms",)),
        ("use of this source code is governed by a bsd style license", ("bsd style license",)),
        ("released under the bsd license", ("bsd license",)),
    ],
    "isc": [
        ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
         "granted", ("for any purpose with or without fee is hereby granted",)),
    ],
    "cc-by-nc": [
        ("licensed under cc by nc 4 0", ("cc by nc",)),
        ("licensed under a creative commons attribution noncommercial 4 0 international license",
         ("creative commons attribution noncommercial",)),
    ],
    "cc-by-sa": [
        ("licensed under cc by sa 4 0", ("cc by sa",)),
        ("licensed under a creative commons attribution sharealike 4 0 international license",
         ("creative commons attribution sharealike",)),
    ],
    "cc-by": [
        ("licensed under cc by 4 0", ("cc by 4",)),
        ("licensed under a creative commons attribution 4 0 international license",
         ("creative commons attribution 4",)),
    ],
    "public-domain": [
        ("this is free and unencumbered software released into the public domain", ("released into the public domain",)),
    ],
    "all-rights-reserved": [
        ("all rights reserved", ("all rights reserved",)),
    ],
}

#: Phrases that name a licence wherever their words stand in a row.
NAMING_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
