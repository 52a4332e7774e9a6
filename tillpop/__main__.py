import sys

from tillpop.cli import main

if __name__ == "__main__":
    sys.exit(main())
