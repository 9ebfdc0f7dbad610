"""Job registry, keyed by CLI job name.

Each job takes a SparkSession, its input paths and keyword parameters, and returns `Reports`.
"""

from collections.abc import Callable

from tallymill.agriculture import inspections, irrigation
from tallymill.banking import identities, kyc, ledger, settlements
from tallymill.feeds import adhoc, audits, conversion, file_profiles
from tallymill.healthcare import bioreactors, episodes, monitoring, triage, vaccines
from tallymill.media import ads, circulation, clicks, music
from tallymill.plans.reports import Reports
from tallymill.retail import (
    cohorts,
    commerce,
    daily_revenue,
    order_book,
    order_files,
    order_intake,
    return_risk,
    scorecards,
    store_orders,
)
from tallymill.streaming import (
    campaign_spend,
    daily_usage,
    latest_vitals,
    merchant_balances,
    order_ingest,
    team_alerts,
)
from tallymill.telecom import activity, network, reach, segments, subscribers, usage
from tallymill.transport import (
    aircraft,
    battery_swaps,
    deliveries,
    food_orders,
    partners,
    rides,
)
from tallymill.workforce import departments, film_crew, payroll, players, ratings

JOBS: dict[str, Callable[..., Reports]] = {
    "commerce": commerce.run,
    "scorecards": scorecards.run,
    "cohorts": cohorts.run,
    "daily-revenue": daily_revenue.run,
    "return-risk": return_risk.run,
    "store-orders": store_orders.run,
    "order-files": order_files.run,
    "order-intake": order_intake.run,
    "order-book": order_book.run,
    "usage": usage.run,
    "activity": activity.run,
    "subscribers": subscribers.run,
    "network": network.run,
    "reach": reach.run,
    "segments": segments.run,
    "kyc": kyc.run,
    "identities": identities.run,
    "settlements": settlements.run,
    "ledger": ledger.run,
    "monitoring": monitoring.run,
    "episodes": episodes.run,
    "triage": triage.run,
    "vaccines": vaccines.run,
    "bioreactors": bioreactors.run,
    "ads": ads.run,
    "clicks": clicks.run,
    "music": music.run,
    "circulation": circulation.run,
    "deliveries": deliveries.run,
    "partners": partners.run,
    "food-orders": food_orders.run,
    "rides": rides.run,
    "battery-swaps": battery_swaps.run,
    "aircraft": aircraft.run,
    "irrigation": irrigation.run,
    "inspections": inspections.run,
    "ratings": ratings.run,
    "departments": departments.run,
    "payroll": payroll.run,
    "film-crew": film_crew.run,
    "players": players.run,
    "convert": conversion.run,
    "audits": audits.run,
    "file-profiles": file_profiles.run,
    "adhoc": adhoc.run,
    "stream-orders": order_ingest.run,
    "stream-vitals": latest_vitals.run,
    "stream-alerts": team_alerts.run,
    "stream-usage": daily_usage.run,
    "stream-spend": campaign_spend.run,
    "stream-balances": merchant_balances.run,
}
