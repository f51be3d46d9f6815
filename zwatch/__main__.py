import sys

from zwatch.cli import main

sys.exit(main())
