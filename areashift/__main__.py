import sys

from areashift.cli import main

sys.exit(main())
