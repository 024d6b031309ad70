"""Fixed vocabulary of size sheets and of the tables this library writes."""

# Kind labels: pickup (皮卡) and non-pickup (非皮卡), as sheets and delivered tables spell them.
PICKUP = "皮卡"
NON_PICKUP = "非皮卡"
# The size label meaning that no product size fits the vehicle.
NO_SIZE = "无可用尺码"

# Sheet headers in the delivered Chinese layout → standard column names used throughout.
SHEET_HEADERS = {
    "主车型": "car",
    "代际": "generation",
    "年份区间": "years",
    "结构": "body",
    "版本": "version",
    "最终尺码": "final_size",
    "分类": "category",
    "驾驶室类型": "cab",
    "货斗长度_ft": "bed_ft",
    "对应尺码": "matched_size",
    "对应长度余量": "length_margin",
    "最终长度余量": "final_margin",
    "无尺码原因": "no_size_reason",
    "品牌": "make",
    "前台车型": "model",
    "开始年": "start_year",
    "子车系": "submodels",
    "参考车型": "ref_vehicle",
    "备注": "notes",
    "迭代状态": "status",
}

# Alias columns per standard column, in priority order. Only the first alias present counts:
# it supplies a missing standard column or fills its blank cells.
SHEET_ALIASES = {
    "model": ["model_name", "车型名", "车姓名"],
    "final_size": ["matched_size"],
}

# Standard text columns of a size sheet; a missing one reads as ''.
SHEET_TEXT_COLUMNS = [
    "car",
    "years",
    "body",
    "version",
    "final_size",
    "category",
    "cab",
    "bed_ft",
    "matched_size",
    "make",
    "model",
    "start_year",
]

# Columns a sheet may derive when absent: name → (source columns, separator).
SHEET_DERIVED = {"car": (["make", "model"], " ")}
