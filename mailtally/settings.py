"""Job configuration describing a help desk's mailbox and filing conventions."""

import tomllib
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Settings:
    """A help desk's identity (required fields) and reporting conventions (optional fields).

    All markers are matched as case-sensitive substrings.

    Attributes:
        inbox: Path of the folder that holds the yearly archives.
        desk_address: The help desk's email address.
        desk_marker: Substring that identifies a resolved sender as the help desk.
        internal_suffix: Lowercase suffix of internal email addresses.
        legacy_prefix: Prefix of legacy account names that are sufficient to identify a sender.
        unknown_internal: Placeholder for an internal user with no email address or matching legacy account name.
        no_sender: Placeholder for a missing sender.
    """

    inbox: str
    desk_address: str
    desk_marker: str
    internal_suffix: str
    legacy_prefix: str
    unknown_internal: str
    no_sender: str

    # Archive folder names are the prefix plus four digits. Excluding a folder also excludes its subfolders.
    archive_prefix: str = "* Archive "
    excluded_folders: tuple[str, ...] = ()

    # Folder path substrings used to classify messages.
    direct_marker: str = "Direct Replies"
    media_marker: str = "Media"
    spam_markers: tuple[str, ...] = ("Spam", "spam")
    close_time_exclusions: tuple[str, ...] = ("Additional", "Media")

    # The mail client's item class for mail, as opposed to receipts, posts and meetings.
    mail_class: int = 43

    # Raw subject substrings that identify bounces or recalls, and internal requests for help.
    bounce_markers: tuple[str, ...] = ("Undeliverable:", "Message Recall")
    help_marker: str = "Input needed: "

    # Punctuation and prefixes that are removed from subjects, in this order.
    subject_noise: tuple[str, ...] = (
        ",",
        "'",
        '"',
        "[EXT] ",
        "RE:",
        "FW:",
        "Input needed: ",
        "Re: ",
        "R:",
        "[EXT]: ",
    )

    # The two ticket formats: "(#CRM - 123)" and "REQ-00000123".
    crm_open: str = "(#"
    crm_separator: str = "- "
    crm_close: str = ")"
    request_prefix: str = "REQ-"
    request_length: int = 8

    # Threads that last this many days or more are excluded from the corresponding average.
    close_cap_days: int = 30
    media_cap_days: int = 15
    area_cap_days: int = 40

    # Bin width and bin count for the media histogram.
    histogram_band_hours: int = 2
    histogram_bands: int = 29

    @property
    def archive_stem(self) -> str:
        """The path prefix shared by all archive roots, up to the year."""
        return f"{self.inbox}\\{self.archive_prefix}"

    def archive_root(self, year: int) -> str:
        """Return the archive folder path for the given year."""
        return f"{self.archive_stem}{year:04d}"

    @classmethod
    def from_toml(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML file whose keys are the field names."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in config.items()
            }
        )


EXAMPLE_DESK = Settings(
    inbox=r"\\desk@example.org\Inbox",
    desk_address="desk@example.org",
    desk_marker="desk@example",
    internal_suffix="@example.org",
    legacy_prefix="ESCM",
    unknown_internal="none@example.org",
    no_sender="unknown",
)
