"""Keyword lists used to distinguish secrets from false positives."""

# Prefixes of common service API keys, JSON Web Tokens and private key files.
SERVICE_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "ghs_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "ya29.",
)
KEY_PREFIXES = (*SERVICE_PREFIXES, "eyJ", "-----BEGIN")

# Identifiers that typically hold secrets. Passwords are user-chosen, so they may be short or dictionary words.
PASSWORD_NAMES = ("password", "passwd", "passphrase", "pwd", "secret")
SECRET_NAMES = (*PASSWORD_NAMES, "token", "key", "credential", "auth", "bearer")

# Identifiers that hold high-entropy but non-sensitive values.
PUBLIC_NAMES = (
    "commit",
    "sha",
    "md5",
    "checksum",
    "digest",
    "hash",
    "uuid",
    "etag",
    "revision",
    "integrity",
    "public",
)

# Words that indicate a placeholder value.
PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "dummy",
    "placeholder",
    "changeme",
    "redacted",
    "your",
    "here",
    "xxx",
    "todo",
)

# Path substrings that indicate examples or checksums, and those that indicate live configuration.
LOW_RISK_PATHS = ("test", "example", "fixture", "docs", "readme", "lock")
CONFIG_PATHS = ("env", "config", "settings", "credentials", "secrets", "deploy")

# Words commonly found in identifiers and dummy values.
COMMON_WORDS = tuple("""
    access account admin and api app application base build cache change class client code config connection content
    create data database default delete description document enabled environment error event factory false field file
    for from function get handler header host index input insert instance item list local login manager message method
    model module name new none not null number object optional output page path private process production property
    provider read replace request required resource response result server service session set settings source
    string system test text the this true type undefined update user value variable version with write
    """.split())
