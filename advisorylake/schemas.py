"""Typed shapes of the feeds and of the stored tables.

Feed shapes are used to read a validated JSON value into typed columns with
one ``variant_get`` cast; output shapes fix the stored tables' columns.
"""

from __future__ import annotations

# One CPE match of an NVD configuration node, with version bounds as text.
CPE_MATCH = (
    "struct<vulnerable:boolean,criteria:string,matchCriteriaId:string,"
    "versionStartExcluding:string,versionStartIncluding:string,"
    "versionEndIncluding:string,versionEndExcluding:string>"
)

_CVSS_DATA = "struct<version:string,vectorString:string,baseScore:double,baseSeverity:string>"

_CVSS_V3 = (
    f"struct<source:string,type:string,cvssData:{_CVSS_DATA},"
    "exploitabilityScore:double,impactScore:double>"
)

_CVSS_V2 = (
    f"struct<source:string,type:string,cvssData:{_CVSS_DATA},baseSeverity:string,"
    "exploitabilityScore:double,impactScore:double,acInsufInfo:boolean,"
    "obtainAllPrivilege:boolean,obtainUserPrivilege:boolean,obtainOtherPrivilege:boolean,"
    "userInteractionRequired:boolean>"
)

_LANG_TEXT = "struct<lang:string,value:string>"

# The parts of an NVD CVE record that reach the flattened tables.
NVD_CVE = (
    "struct<id:string,published:string,lastModified:string,sourceIdentifier:string,"
    f"vulnStatus:string,descriptions:array<{_LANG_TEXT}>,"
    f"metrics:struct<cvssMetricV31:array<{_CVSS_V3}>,cvssMetricV30:array<{_CVSS_V3}>,"
    f"cvssMetricV2:array<{_CVSS_V2}>>,"
    f"weaknesses:array<struct<source:string,type:string,description:array<{_LANG_TEXT}>>>,"
    "configurations:array<struct<operator:string,"
    f"nodes:array<struct<operator:string,negate:boolean,cpeMatch:array<{CPE_MATCH}>>>>>,"
    "references:array<struct<url:string,source:string,tags:array<string>>>>"
)

# Columns of the flattened CVE table, in stored order.
CVE_COLUMNS = [
    "id",
    "source_identifier",
    "published",
    "last_modified",
    "vuln_status",
    "description",
    "cvss_version",
    "cvss_vector",
    "cvss_base_severity",
    "cvss_base_score",
    "exploitability_score",
    "impact_score",
    "v2_fields",
    "weaknesses",
    "references",
    "epss_score",
    "vulnerable_product",
]

# The 17 text fields of an exploit listing row, in file order.
EXPLOIT_FIELDS = [
    "id",
    "file",
    "description",
    "date_published",
    "author",
    "type",
    "platform",
    "port",
    "date_added",
    "date_updated",
    "verified",
    "codes",
    "tags",
    "aliases",
    "screenshot_url",
    "application_url",
    "source_url",
]
