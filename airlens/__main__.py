import sys

from airlens.cli import main

sys.exit(main())
