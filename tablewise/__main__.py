"""``python -m tablewise``: see :mod:`tablewise.cli`."""

import sys

from tablewise.cli import main

sys.exit(main())
