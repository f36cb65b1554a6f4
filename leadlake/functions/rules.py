"""Fixed values of the forms that results depend on, stated once.

Each list is in the forms' own order; where order decides the outcome (first match wins) the
comment says so.
"""

# The four allowed amount labels of the amount page.
AMOUNT_LABELS = ("10萬-20萬", "20萬-30萬", "30萬-50萬", "50萬-100萬")

# Tracking parameters kept from a page URL, in the order they are written back.
TRACKING_KEYS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term", "source", "fbclid", "ttclid")

# Warning-account answers, compared after trim and lower-casing.
BLOCKED_ANSWERS = ("警示戶", "是", "yes", "true", "1")
CLEAR_ANSWERS = ("非警示戶", "不是警示戶", "否", "no", "false", "0")
# The C form blocks on this one exact answer only.
C_BLOCKED_ANSWER = "警示戶"

# Device rules: (substrings, label), case-insensitive, first match wins. Android splits on 'mobile'.
DEVICE_RULES = (
    (("ipad", "tablet"), "平板"),
    (("iphone", "ipod"), "手機（iPhone）"),
    (("android",), None),
    (("windows",), "桌機（Windows）"),
    (("macintosh", "mac os x"), "桌機（macOS）"),
    (("linux",), "桌機（Linux）"),
)
ANDROID_MOBILE_LABEL = "手機（Android）"
ANDROID_TABLET_LABEL = "平板（Android）"
OTHER_DEVICE_LABEL = "其他設備"

# Browser rules: (substrings, label), case-insensitive, first match wins (Edge before Chrome before Safari).
BROWSER_RULES = (
    (("fban", "fbav", "fb_iab"), "Facebook 內建瀏覽器"),
    (("instagram",), "Instagram 內建瀏覽器"),
    (("line/",), "LINE 內建瀏覽器"),
    (("edg/",), "Microsoft Edge"),
    (("crios/",), "Google Chrome（iOS）"),
    (("chrome/",), "Google Chrome"),
    (("fxios/",), "Firefox（iOS）"),
    (("firefox/",), "Firefox"),
    (("safari/",), "Safari"),
)
OTHER_BROWSER_LABEL = "其他瀏覽器"

# Version tag the amount page appends to the apply-page link.
FORWARD_VERSION_TAG = "2026072703"

# Session-storage keys of the saved amount choice, per form.
C_CHOICE_KEY = "form_c_selected_amount"
H_CHOICE_KEY = "form_h_selected_amount"

# Event parameters sent with each accepted lead, per form variant.
EVENT_CONTENT_NAMES = {"C": "D項目C版本", "H": "D項目H版本"}
EVENT_CONTENT_CATEGORY = "貸款申請"
EVENT_CURRENCY = "TWD"

# Stand-in values used when a site has no usable settings (not live links or ids).
DEFAULT_CONTACT_URL = "https://chat.example/default"
DEFAULT_SHORT_LINK_PREFIX = "https://short.example/"
DEFAULT_DESTINATIONS = ("999999999991", "999999999992")

# Outside address lookup: an answer counts only within this many milliseconds of the page load.
LOOKUP_BOUND_MS = 2500
