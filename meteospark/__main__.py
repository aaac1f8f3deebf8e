import sys

from meteospark.cli import main

sys.exit(main())
