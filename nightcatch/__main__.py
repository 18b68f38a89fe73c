"""Command-line entry point: ``python -m nightcatch``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from nightcatch.plans.run import checked_stages, run_stages
from nightcatch.plans.settings import Settings, SettingsError
from nightcatch.plans.stages import DAILY_STAGES, ON_REQUEST_STAGES
from nightcatch.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. The exit code is 0 if all stages succeed, 1 if any fails, and 2 for invalid usage or settings."""
    parser = argparse.ArgumentParser(
        prog="nightcatch", description="Load, clean, check and deliver field forms."
    )
    parser.add_argument(
        "--settings",
        type=Path,
        default="settings.json",
        help="a JSON file (default: %(default)s)",
    )
    mode_group = parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument("--all", action="store_true", help="run the daily stages")
    mode_group.add_argument(
        "--stages", nargs="+", metavar="STAGE", help="run these stages"
    )
    mode_group.add_argument("--list", action="store_true", help="list the stages")
    args = parser.parse_args(argv)

    if args.list:
        for title, stages in (
            ("Daily, in this order:", DAILY_STAGES),
            ("On request:", ON_REQUEST_STAGES),
        ):
            print(
                title,
                *(
                    f"  {name:<20}{stage.work.__doc__}"
                    for name, stage in stages.items()
                ),
                sep="\n",
            )
        return 0
    try:
        settings = Settings.from_json(args.settings.read_text(encoding="utf-8"))
        stage_names = checked_stages(settings, args.stages or DAILY_STAGES)
    except (OSError, SettingsError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightcatch").setLevel(logging.INFO)
    run = run_stages(build_session(), settings, stage_names)
    for outcome in run.outcomes:
        status = (
            f"ok, {outcome.rows_written:,} written"
            if outcome.success
            else outcome.error_text
        )
        print(f"{outcome.stage:<20}{status}")
    return 0 if run.success else 1


if __name__ == "__main__":
    sys.exit(main())
