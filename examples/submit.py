"""Entry point for ``spark-submit``. The package must be installed or passed with ``--py-files``."""

from mailtally.cli import main

if __name__ == "__main__":
    main()
