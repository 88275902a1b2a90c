import sys

from palmares.cli import main

sys.exit(main())
